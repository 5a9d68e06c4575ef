"""Expected results of the export queries, in DuckDB SQL."""

from collections.abc import Callable

from tripleloom.graph.sql import GRAPH_STATISTICS
from tripleloom.sql import (
    BLANK_NODE,
    CLASS_IRI,
    EX,
    IRI_TEXT,
    LANGUAGE_TAG,
    build_query,
)


def _bracketed_iri_sql(iri: str) -> str:
    return f"'<' || {iri} || '>'"


def _prefixed_iri_sql(iri: str) -> str:
    namespace_pattern = EX.replace(".", "[.]") + "(inchikey|compound|sio|rdf|xsd)/"
    return rf"regexp_replace({_bracketed_iri_sql(iri)}, '^<{namespace_pattern}(\w[\w-]*)>$', '\1:\2')"


def _serialized_terms_sql(table: str, format_iri: Callable[[str], str]) -> str:
    return rf"""
    SELECT DISTINCT s, if(starts_with(s, '_:'), s, {format_iri("s")}) AS subject,
        {format_iri("p")} AS verb,
        CASE o_kind WHEN 'iri' THEN {format_iri("o")} WHEN 'bnode' THEN o ELSE
            '"' || replace(replace(replace(replace(
                o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
            || coalesce('@' || o_lang, '^^' || {format_iri("o_datatype")}, '')
        END AS object
    FROM {table}
    WHERE regexp_full_match(s, if(starts_with(s, '_:'), '{BLANK_NODE}', '{IRI_TEXT}'))
        AND regexp_full_match(p, '{IRI_TEXT}')
        AND CASE o_kind
            WHEN 'iri' THEN regexp_full_match(o, '{IRI_TEXT}')
            WHEN 'bnode' THEN regexp_full_match(o, '{BLANK_NODE}')
            WHEN 'literal' THEN coalesce(
                regexp_full_match(o_lang, '{LANGUAGE_TAG}'),
                regexp_full_match(o_datatype, '{IRI_TEXT}'), true)
        END"""


def _ntriples_lines_sql(triples: str) -> str:
    return f"""
    SELECT DISTINCT concat_ws(' ', subject, verb, object, '.') AS line_text
    FROM ({_serialized_terms_sql(triples, _bracketed_iri_sql)})"""


def _select_triples_sql(
    table: str, predicate: str, value: str, kind: str = "iri", datatype: str = ""
) -> str:
    return f"""
    SELECT s, '{EX}{predicate}' AS p, ({value})::VARCHAR AS o, '{kind}' AS o_kind,
        '{EX}' || nullif('{datatype}', '') AS o_datatype, NULL::VARCHAR AS o_lang
    FROM {table} WHERE o IS NOT NULL"""


def _class_iri_sql(class_id: str) -> str:
    return CLASS_IRI.replace("class_id", class_id)


EXPORT_NTRIPLES = _ntriples_lines_sql("reference_triples")

EXPORT_ONTOLOGY = build_query(
    _ntriples_lines_sql("ontology"),
    f"""
    classes AS (SELECT *, {_class_iri_sql("chemont_id")} AS s FROM class_terms),
    steps AS (SELECT s, unnest(is_a) AS parent FROM classes),
    ontology AS (
        {_select_triples_sql("classes", "rdf/type", f"'{EX}owl/Class'")} UNION
        {_select_triples_sql("classes", "rdfs/label", "class_name", "literal")} UNION
        {_select_triples_sql("steps", "rdfs/subClassOf", _class_iri_sql("parent"))} UNION
        {_select_triples_sql("classes", "dct/isReplacedBy", _class_iri_sql("replaced_by"))} UNION
        {_select_triples_sql("classes", "owl/deprecated", "is_obsolete OR NULL", "literal", "xsd/boolean")}
    )""",
)

DESCRIBE_GRAPHS = build_query(
    _ntriples_lines_sql("description"),
    f"""
    sizes AS (
        SELECT * EXCLUDE (p), if(is_total, NULL, p) AS property,
            '{EX}dataset/' || graph_name AS dataset, dataset || '/' || md5(property) AS part
        FROM ({GRAPH_STATISTICS})
    ),
    parts AS (SELECT dataset AS s, part FROM sizes),
    datasets AS (SELECT *, coalesce(part, dataset) AS s FROM sizes),
    description AS (
        {_select_triples_sql("datasets", "rdf/type", f"'{EX}void/Dataset'")} UNION
        {_select_triples_sql("parts", "void/propertyPartition", "part")} UNION
        {_select_triples_sql("datasets", "void/property", "property")} UNION
        {_select_triples_sql("datasets", "void/triples", "n_triples", "literal", "xsd/integer")} UNION
        {_select_triples_sql("datasets", "void/distinctObjects", "n_objects", "literal", "xsd/integer")} UNION
        {_select_triples_sql("datasets", "void/distinctSubjects", "n_subjects", "literal", "xsd/integer")}
    )""",
)

EXPORT_TURTLE = f"""
SELECT s, subject || ' ' || string_agg(verb || ' ' || objects, ' ; ' ORDER BY verb) || ' .'
    AS statement_text
FROM (
    SELECT s, subject, verb, string_agg(object, ' , ' ORDER BY object) AS objects
    FROM ({_serialized_terms_sql("key_triples", _prefixed_iri_sql)}) GROUP BY ALL
)
GROUP BY s, subject
"""
