"""DataFrame views of a data directory, used as input by most jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.classes.memberships import memberships, superclasses
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.graph import relations
from tripleloom.lookup import attempts
from tripleloom.sources.tables import read_table
from tripleloom.vocabulary import VOCABULARY, Vocabulary

TRIPLE_TABLES = ("mention_triples", "key_triples", "reference_triples")

# Default superclass for queries that accept one.
SUPERCLASS = "CHEMONTID:7000003"


@dataclass(frozen=True)
class Corpus:
    """Lazy views of the tables in ``data_dir``, whose IRIs use the namespaces in ``vocabulary``."""

    spark: SparkSession
    data_dir: str
    vocabulary: Vocabulary = VOCABULARY

    def table(self, name: str) -> DataFrame:
        """Read the named table as stored."""
        return read_table(self.spark, self.data_dir, name)

    def graphs(
        self, table_names: Sequence[str] = TRIPLE_TABLES
    ) -> dict[str, DataFrame]:
        """Return the triple columns of each table, keyed by table name."""
        return {name: self.table(name).select(*TRIPLE_COLUMNS) for name in table_names}

    def triples(self, table_names: Sequence[str] = TRIPLE_TABLES) -> DataFrame:
        """Union the triples of the given tables without deduplicating."""
        return reduce(DataFrame.unionByName, self.graphs(table_names).values())

    def mentions(self) -> DataFrame:
        """Return all mention rows; see `relations.mentions`."""
        return relations.mentions(self.table("mention_triples"))

    def mention_pairs(self) -> DataFrame:
        """Return the distinct (``publication``, ``compound``) mentions across all releases."""
        return self.mentions().select("publication", "compound").distinct()

    def links(self, predicates: Sequence[str] = relations.LINK_PREDICATES) -> DataFrame:
        """Return all link rows; see `relations.links`."""
        return relations.links(self.table("key_triples"), predicates, self.vocabulary)

    def pairs_of_interest(self) -> DataFrame:
        """Return the distinct (``cid``, ``inchikey``) links of mentioned compounds."""
        mentioned_links = relations.filter_mentioned_links(
            self.links(), self.mentions()
        )
        return mentioned_links.select("cid", "inchikey").distinct()

    def log(self) -> DataFrame:
        """Return the log of requests to the classification service."""
        return self.table("lookup_attempts")

    def outcomes(self, *columns: str) -> DataFrame:
        """Return the lookup outcome of each requested key; see `attempts.outcomes`."""
        return attempts.outcomes(self.log(), *columns)

    def answers(self, *fields: str) -> DataFrame:
        """Return the given class fields for each key with a successful lookup."""
        return attempts.answers(self.log(), *fields)

    def memberships(self, direct_only: bool = False) -> DataFrame:
        """Return the (``compound``, ``class_id``) pairs from the service, with ``is_direct``."""
        fields = attempts.PARENTS[:1] if direct_only else attempts.PARENTS
        return memberships(self.links(), self.answers(*fields))

    def superclasses(self) -> DataFrame:
        """Return each ``compound`` with every ``superclass`` the service assigns to its keys."""
        return superclasses(self.links(), self.answers("superclass"))

    def compounds_in(self, superclass: str) -> DataFrame:
        """Return each ``compound`` that has a key in the given superclass."""
        return (
            self.superclasses()
            .filter(col("superclass") == superclass)
            .select("compound")
        )
