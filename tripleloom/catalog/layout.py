"""Directory layout of the databases that a build reads and writes."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote


@dataclass(frozen=True)
class Layout:
    """Paths for a store with releases at ``<root>/<category>/<database>/<release>``.

    Build output is written under ``output_root`` if set, otherwise under ``root``.
    """

    root: str = "/rdf"
    output_root: str | None = None
    literature_category: str = "lit"
    mention_database: str = "PMID_CID"
    mention_folder: str = "pmid_cid.ttl"
    graph_database: str = "compound_classes"
    chemistry_category: str = "chem"
    manifest_database: str = "void"
    manifest_file: str = "void.ttl"
    provenance_folder: str = "prov"
    work_folder: str = "_work"

    def path(self, *segments: str) -> str:
        """Join ``segments`` onto the store root."""
        return "/".join([self.root.rstrip("/"), *segments])

    def output_path(self, *segments: str) -> str:
        """Join ``segments`` onto the build output root."""
        return "/".join([(self.output_root or self.root).rstrip("/"), *segments])

    def manifest(self, release: str) -> str:
        """Return the path of a release's manifest file."""
        return f"{self.manifests}/{release}/{self.manifest_file}"

    @property
    def mentions(self) -> str:
        """Path of the database of publication-compound mentions."""
        return self.path(self.literature_category, self.mention_database)

    @property
    def manifests(self) -> str:
        """Path of the manifest database. The dump databases use the same release names."""
        return self.path(self.chemistry_category, self.manifest_database)

    @property
    def graphs(self) -> str:
        """Path of the database that class graphs are published to."""
        return self.output_path(self.literature_category, self.graph_database)

    def state_folder(self, release: str) -> str:
        """Return the directory for a release's build inputs and lookup attempts.

        It is separate from the published output.
        """
        return self.output_path(
            self.work_folder, self.graph_database, encode_folder_name(release)
        )

    def provenance_file(self, release: str) -> str:
        """Return the path of the provenance file for a class graph release."""
        file_name = f"{self.graph_database}-{encode_folder_name(release)}.ttl"
        return self.output_path(self.provenance_folder, file_name)


LAYOUT = Layout()


def encode_folder_name(release: str) -> str:
    """Percent-encode a release name as one non-hidden path segment. Safe names are unchanged."""
    encoded = quote(release, safe="") or "%"
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded
