"""The namespaces that a store's IRIs are built from."""

from __future__ import annotations

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Vocabulary:
    """Maps each prefix used by the jobs to its namespace. Override any that differ in your store."""

    cito: str = "http://example.org/cito/"
    compound: str = "http://example.org/compound/"
    dataset: str = "http://example.org/dataset/"
    dct: str = "http://example.org/dct/"
    fabio: str = "http://example.org/fabio/"
    inchikey: str = "http://example.org/inchikey/"
    obo: str = "http://example.org/obo/"
    owl: str = "http://example.org/owl/"
    prov: str = "http://example.org/prov/"
    rdf: str = "http://example.org/rdf/"
    rdfs: str = "http://example.org/rdfs/"
    reference: str = "http://example.org/reference/"
    run: str = "http://example.org/run/"
    sio: str = "http://example.org/sio/"
    store: str = "http://example.org/store/"
    void: str = "http://example.org/void/"
    xsd: str = "http://example.org/xsd/"

    def iri(self, prefixed_name: str) -> str:
        """Expand a prefixed name such as ``rdf:type`` to a full IRI. Raise on an unknown prefix."""
        prefix, _, local_name = prefixed_name.partition(":")
        return self.namespaces(prefix)[prefix] + local_name

    def namespaces(self, *prefixes: str) -> dict[str, str]:
        """Return the namespace of each given prefix."""
        namespace_by_prefix = asdict(self)
        unknown = [prefix for prefix in prefixes if prefix not in namespace_by_prefix]
        if unknown:
            raise ValueError(f"unknown prefix: {', '.join(unknown)}")
        return {prefix: namespace_by_prefix[prefix] for prefix in prefixes}


VOCABULARY = Vocabulary()

# The namespaces under which the W3C, PubChem and the ontology projects publish these terms.
PUBLIC_VOCABULARY = Vocabulary(
    cito="http://purl.org/spar/cito/",
    compound="http://rdf.ncbi.nlm.nih.gov/pubchem/compound/",
    dataset="http://rdf.ncbi.nlm.nih.gov/pubchem/void.ttl#",
    dct="http://purl.org/dc/terms/",
    fabio="http://purl.org/spar/fabio/",
    inchikey="http://rdf.ncbi.nlm.nih.gov/pubchem/inchikey/",
    obo="http://purl.obolibrary.org/obo/",
    owl="http://www.w3.org/2002/07/owl#",
    prov="http://www.w3.org/ns/prov#",
    rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    rdfs="http://www.w3.org/2000/01/rdf-schema#",
    reference="http://rdf.ncbi.nlm.nih.gov/pubchem/reference/",
    sio="http://semanticscience.org/resource/",
    void="http://rdfs.org/ns/void#",
    xsd="http://www.w3.org/2001/XMLSchema#",
)
