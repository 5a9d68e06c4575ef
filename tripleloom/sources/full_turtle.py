"""Reader for the full Turtle grammar.

Compared with `tripleloom.sources.turtle`, it adds support for nested blank nodes, collections, all
four string forms, bare numbers and booleans, relative IRIs, both directive styles, comments in any
position and multiple statements per line. It is also several times slower.

Nesting is parsed without a stack, so neither a file nor a statement has to fit in one task. A
running sum over brackets gives each token its nesting level. Within one level of one statement the
grammar is flat: an object belongs to the most recent predicate and bracket or subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    last,
    length,
    lit,
    map_contains_key,
    md5,
    nullif,
    regexp_extract,
    replace,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from tripleloom.functions import iris, terms
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.operators.joins import anti_join, spread_join
from tripleloom.operators.ordered import carry_forward, scan
from tripleloom.sources import prefixes
from tripleloom.sources.long_strings import join_long_strings
from tripleloom.sources.text import ParseResult, read_lines
from tripleloom.sources.turtle_tokens import (
    BASE,
    NUMBER_START_CHARS,
    STRING,
    starts_with_any,
    tokenize,
)
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize_lookup_table, materialize

# Valid role transitions within one nesting level, outside collections: ^ is the start, S a subject,
# B a bracketed subject that may stand alone, P a predicate and O an object.
_TRANSITIONS = "^S ^B SP BP B. PO O, O; O. O] ,O ;P ;; ;. ;] [P []".split()
# Token kinds allowed in each role: i is an IRI, b a blank node and l a literal.
_ROLE_KINDS = "Si Sb S[ S( S@ B[ Pi Pa Oi Ob Ol O[ O(".split()

_STATEMENT_KEY = ("file_path", "statement_no")
_SCOPE_KEY = ("file_path", "scope")
_ORDER = ("line_no", "position")
_TERM_COLUMNS = ("subject", "predicate", "object", "datatype")


def read_full_turtle(
    spark: SparkSession, paths: Sequence[str], vocabulary: Vocabulary = VOCABULARY
) -> ParseResult:
    """Read Turtle files and directories in a single scan."""
    return parse_full_turtle(read_lines(spark, paths), vocabulary)


def parse_full_turtle(
    lines: DataFrame, vocabulary: Vocabulary = VOCABULARY, blocks: int | None = None
) -> ParseResult:
    """Parse Turtle from a DataFrame of ``file_path``, ``line_no`` and ``line_text``.

    Relative IRIs resolve against the file's own IRI until it declares a base. Anonymous blank
    nodes get labels that are unique across files. A malformed statement produces no triples, and
    parsing resumes after its terminating dot.
    """
    tokens = _annotate_tokens(tokenize(join_long_strings(lines), blocks), blocks)
    raw_triples = materialize(
        _extract_raw_triples(
            _with_parse_context(tokens, vocabulary, blocks), vocabulary
        ),
        "turtle-items",
    )
    resolved = _resolve_terms(raw_triples)

    errors = resolved.filter(col("reason").isNotNull()).groupBy(*_STATEMENT_KEY)
    errors = materialize_lookup_table(
        errors.agg(F.min("reason").alias("reason")), "turtle-broken"
    )
    triples = spread_join(
        resolved.filter("is_triple"), errors, _STATEMENT_KEY, "left_anti"
    )
    error_spans = (
        spread_join(
            raw_triples.select(*_STATEMENT_KEY, "line_no"), errors, _STATEMENT_KEY
        )
        .groupBy(*_STATEMENT_KEY, "reason")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    )
    malformed = lines.withColumnRenamed("line_no", "first_line").join(
        error_spans, ["file_path", "first_line"]
    )
    return ParseResult(
        triples.select("file_path", *TRIPLE_COLUMNS),
        malformed.select("file_path", "first_line", "last_line", "line_text", "reason"),
    )


def _annotate_tokens(tokens: DataFrame, blocks: int | None) -> DataFrame:
    """Add each token's statement number, nesting level, prefix scope and adjacent token kinds.

    A SPARQL-style (dotless) directive is a separate statement with a negative number, unless it
    appears inside another statement.
    """
    kind, dotless = col("kind"), col("dotless")
    is_dot = ((kind == ".") & ~dotless).cast("int")
    is_standalone = dotless & (coalesce("kind_written_before", lit(".")) == ".")
    statement_no = when(is_standalone, -col("scope")).otherwise(
        col("statement_no") - is_dot
    )
    return scan(
        tokens,
        ["file_path"],
        _ORDER,
        sums={
            "statement_no": is_dot,
            "level": kind.isin("[", "(").cast("int") - kind.isin("]", ")").cast("int"),
            "scope": (kind == "@").cast("int"),
        },
        previous={"kind_before": kind, "kind_written_before": when(~dotless, kind)},
        following={"next": struct("kind", *_ORDER)},
        blocks=blocks,
    ).withColumn("statement_no", statement_no)


def _new_blank_node(label_prefix: str, location: Column) -> Column:
    path_hash = substring(md5("file_path"), 1, 20)
    return concat_ws(
        "_",
        lit(f"_:{label_prefix}"),
        path_hash,
        location["line_no"],
        location["position"],
    )


def _with_parse_context(
    tokens: DataFrame, vocabulary: Vocabulary, blocks: int | None
) -> DataFrame:
    """Add each token's ``role``, ``term`` and the preceding parser state at its nesting level.

    An opening bracket appears twice: as a term of the outer level, and as the start of the inner.
    ``ends_line`` is true for dots and for a statement's last token on each line.
    """
    kind = col("kind")
    next_kind = col("next.kind")
    level = col("level")
    is_opening = kind.isin("[", "(")
    is_closing = kind.isin("]", ")")
    location = struct(*_ORDER)
    is_first = coalesce("kind_before", lit(".")) == "."
    role = (
        when(kind.isin(*",;.])"), kind)
        .when(is_first & (kind == "[") & (next_kind != "]"), "B")
        .when(is_first, "S")
        .when(~is_opening & ~next_kind.isin(*",;.])"), "P")
        .otherwise("O")
    )
    term = (
        when(kind == "[", _new_blank_node("node", location))
        .when((kind == "(") & (next_kind == ")"), f"<{vocabulary.iri('rdf:nil')}>")
        .when(kind == "(", _new_blank_node("cell", col("next")))
        .when(kind == "a", f"<{vocabulary.iri('rdf:type')}>")
        .otherwise(col("token"))
    )
    token_level = level - is_opening.cast("int") + is_closing.cast("int")
    level_roles = array(
        struct(token_level.alias("level"), role.alias("role")),
        when(is_opening, struct(level, kind.alias("role"))),
    )
    tokens_with_roles = tokens.select(
        *_STATEMENT_KEY,
        *_ORDER,
        "scope",
        "kind",
        next_kind.alias("next_kind"),
        ((kind == ".") | ~col("next.line_no").eqNullSafe(col("line_no"))).alias(
            "ends_line"
        ),
        term.alias("term"),
        inline(level_roles),
    ).filter(col("role").isNotNull())

    role, term = col("role"), col("term")
    parser_state = {
        "role_before": role,
        "bracket": when(role.isin("[", "("), role),
        "owner": when(role.isin(*"SB["), term),
        "verb": when(role == "P", term),
        "place_before": location,
    }
    # Put the statement number first: sorting by a number is much faster than sorting by a path.
    return carry_forward(
        tokens_with_roles,
        ["statement_no", "file_path", "level"],
        _ORDER,
        parser_state,
        blocks,
    )


def _extract_raw_triples(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Extract the unresolved triples that each token completes, and flag ``malformed`` tokens.

    A valid token that completes no triple is kept only if ``ends_line`` is true, which is enough
    to report the line range of a malformed statement.
    """
    role = col("role")
    kind = col("kind")
    term = col("term")
    bracket = col("bracket")
    previous_role = coalesce("role_before", lit("^"))
    in_collection = bracket.eqNullSafe("(")
    is_term = role.isin(*"SBPO")
    verb = col("verb")
    next_kind = col("next_kind")
    is_declaration = (
        (verb == prefixes.prefix_of(verb)) & term.startswith("<") & (next_kind == ".")
    )
    is_valid = (
        when(next_kind.isNull() & (role != "."), False)
        .when(in_collection, kind.isin(*"ibl[()"))
        .when(~concat(previous_role, role).isin(_TRANSITIONS), False)
        .when(
            (role == "O") & (col("owner") == "@prefix"), is_declaration.eqNullSafe(True)
        )
        .when(is_term, concat(role, kind).isin(_ROLE_KINDS))
        .when(role == ".", bracket.isNull())
        .when(role == "]", bracket.isNotNull())
        .otherwise(~col("owner").eqNullSafe("@prefix"))
    )

    def build_triple(
        condition: Column, subject: Column, predicate: Column, obj: Column
    ) -> Column:
        fields = (
            subject.alias("subject"),
            predicate.alias("predicate"),
            obj.alias("object"),
        )
        return when(condition, struct(*fields))

    rdf_first, rdf_rest, rdf_nil = (
        lit(f"<{vocabulary.iri(f'rdf:{name}')}>") for name in ("first", "rest", "nil")
    )
    list_node = when(is_term, _new_blank_node("cell", struct(*_ORDER))).otherwise(
        rdf_nil
    )
    first_triple = build_triple(is_term, list_node, rdf_first, term)
    rest_triple = build_triple(
        previous_role != "(",
        _new_blank_node("cell", col("place_before")),
        rdf_rest,
        list_node,
    )
    token_triples = (
        when(~in_collection, array(build_triple(role == "O", col("owner"), verb, term)))
        .when(previous_role == "(", array(first_triple))
        .when(is_term, array(first_triple, rest_triple))
        .otherwise(array(rest_triple))
    )
    raw_triples = tokens.filter(~role.isin("[", "(")).select(
        *_STATEMENT_KEY,
        "line_no",
        "scope",
        "ends_line",
        (~is_valid).alias("malformed"),
        inline_outer(token_triples),
    )
    is_needed = col("object").isNotNull() | col("malformed") | col("ends_line")
    return _split_literals(raw_triples.filter(is_needed).drop("ends_line"), vocabulary)


def _split_literals(raw_triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Split each literal ``object`` into the columns ``text``, ``o_lang`` and ``datatype``."""
    obj, quoted = col("object"), col("quoted")
    is_string = substring(obj, 1, 1).isin('"', "'")
    suffix = substr(obj, length(quoted) + 1)
    inferred_type = (
        when(obj.isin("true", "false"), "boolean")
        .when(~starts_with_any(obj, NUMBER_START_CHARS), None)
        .when(obj.rlike(r"\A[\d.+-]++[eE]"), "double")
        .when(obj.rlike(r"\A[\d+-]*+\."), "decimal")
        .when(obj.rlike(r"\A[\d+-]"), "integer")
    )
    is_long_string = substring(quoted, 1, 3).isin('"""', "'''")
    unquoted = when(is_long_string, terms.strip_delimiters(quoted, 3)).otherwise(
        terms.strip_delimiters(quoted)
    )
    return (
        raw_triples.withColumn(
            "quoted", when(is_string, regexp_extract(obj, STRING, 0))
        )
        .withColumns(
            {
                "text": when(inferred_type.isNotNull(), obj).otherwise(
                    terms.unescape(unquoted)
                ),
                "o_lang": nullif(regexp_extract(suffix, r"\A\s*+@(.*)", 1), lit("")),
                "datatype": coalesce(
                    concat(lit(f"<{vocabulary.xsd}"), inferred_type, lit(">")),
                    nullif(
                        regexp_extract(suffix, r"(?s)\A\s*+\^\^\s*+(.*)", 1), lit("")
                    ),
                ),
            }
        )
        .withColumn("object", when(col("text").isNull(), obj))
        .drop("quoted")
    )


def _parse_bracketed_iri(token: Column) -> Column:
    return terms.unescape(terms.strip_delimiters(token))


def _file_iri() -> Column:
    path = col("file_path")
    return when(iris.is_absolute(path), path).otherwise(concat(lit("file://"), path))


def _base_iri() -> Column:
    return coalesce(try_element_at("namespaces", lit(BASE)), _file_iri())


def _resolve_declarations(directives: DataFrame) -> DataFrame:
    """Resolve the absolute ``namespace`` that each directive binds its ``prefix`` to.

    A relative base depends on the previous base, so it is resolved along the chain of base
    directives that starts at the file's most recent absolute base.
    """
    declarations = directives.select(
        *_SCOPE_KEY,
        col("predicate").alias("prefix"),
        _parse_bracketed_iri(col("object")).alias("namespace"),
    )
    namespace = col("namespace")
    is_base = col("prefix") == BASE
    file_window = Window.partitionBy("file_path").orderBy("scope")
    chain_window = Window.partitionBy("file_path", "chain_no").orderBy("scope")
    chain_no = count_if(is_base & iris.is_absolute(namespace)).over(file_window)
    chain = collect_list(when(is_base, namespace)).over(chain_window)
    new_base = aggregate(
        "chain", _file_iri(), lambda base, iri: iris.resolve(iri, base)
    )
    base = coalesce(last("new_base", ignorenulls=True).over(chain_window), _file_iri())
    absolute_iri = when(is_base, col("new_base")).otherwise(
        iris.resolve(namespace, col("base"))
    )
    return (
        declarations.withColumn("chain_no", chain_no)
        .withColumn("chain", chain)
        .withColumn("new_base", when(is_base, new_base))
        .withColumn("base", base)
        .withColumn("namespace", absolute_iri)
        .select(*declarations.columns)
    )


def _resolve_terms(raw_triples: DataFrame) -> DataFrame:
    """Resolve raw tokens into the triple columns, recording any error in ``reason``."""
    tokens = array(*_TERM_COLUMNS)
    namespaces = col("namespaces")

    def get_prefix(token: Column) -> Column:
        return when(token.startswith("<"), BASE).otherwise(prefixes.prefix_of(token))

    def is_unbound(token: Column) -> Column:
        return ~get_prefix(token).isin(BASE, "_:") & ~map_contains_key(
            namespaces, get_prefix(token)
        )

    def expand(token: Column) -> Column:
        return (
            when(
                token.startswith("<"),
                iris.resolve(_parse_bracketed_iri(token), _base_iri()),
            )
            .when(terms.is_blank_node(token), token)
            .otherwise(
                prefixes.expand_prefixed_name(
                    replace(token, lit("\\"), lit("")), namespaces
                )
            )
        )

    is_triple = col("subject") != "@prefix"
    # Extract the prefixes used in each scope, the directives and the malformed rows in one scan.
    summary = raw_triples.select(
        *_SCOPE_KEY,
        *[get_prefix(col(name)).alias(f"{name}_prefix") for name in _TERM_COLUMNS],
        *[when(~is_triple, col(name)).alias(name) for name in _TERM_COLUMNS],
        when(~is_triple | col("malformed"), col("statement_no")).alias("statement_no"),
        "malformed",
    )
    summary = materialize(summary.distinct(), "turtle-outline")
    used_prefix = explode(array(*[f"{name}_prefix" for name in _TERM_COLUMNS]))
    prefix_usages = summary.select(*_SCOPE_KEY, used_prefix.alias("prefix")).distinct()
    valid_directives = anti_join(
        summary.filter(~is_triple), summary.filter("malformed"), *_STATEMENT_KEY
    )
    declarations = _resolve_declarations(materialize(valid_directives, "directives"))
    namespace_lookup = materialize_lookup_table(
        prefixes.namespaces_in_scope(prefix_usages, declarations, _SCOPE_KEY),
        "namespaces",
    )

    s, p, o, datatype = (col("expanded")[i] for i in range(len(_TERM_COLUMNS)))
    kind = (
        when(col("text").isNotNull(), "literal")
        .when(terms.is_blank_node(col("object")), "bnode")
        .otherwise("iri")
    )
    reason = when(col("malformed"), "malformed, misplaced or missing term").when(
        is_triple & greatest(*[is_unbound(col(name)) for name in _TERM_COLUMNS]),
        "unbound prefix",
    )
    return (
        spread_join(raw_triples, namespace_lookup, _SCOPE_KEY)
        .withColumn("expanded", transform(tokens, expand))
        .withColumns({"s": s, "p": p, "o": coalesce("text", o), "o_datatype": datatype})
        .withColumns({"o_kind": kind, "is_triple": is_triple, "reason": reason})
    )
