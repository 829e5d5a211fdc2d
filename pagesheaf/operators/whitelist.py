"""The host whitelist, which controls which pages may be stored and which links are followed."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, exists, lit, size

from pagesheaf import defaults
from pagesheaf.functions.expressions import nested_literal, let
from pagesheaf.operators.signatures import Signatures
from pagesheaf.operators.terms import TermTable


class Whitelist(TermTable):
    """Trusted hosts. A host is *trusted* if it equals an entry, and *followable* if it contains one as a substring."""

    COLUMNS = ("host",)
    TERM = "host"

    @classmethod
    def default(cls, spark: SparkSession) -> "Whitelist":
        """Return the built-in whitelist."""
        return cls.of(spark, [(host,) for host in defaults.TRUSTED_HOSTS])

    def with_gates(self, df: DataFrame, host: Column) -> DataFrame:
        """Add the flags ``trusted`` and ``followable`` for ``host``; neither is ever null."""
        df = df.withColumn("_host", coalesce(host, lit("")))
        hostname = col("_host")
        if self.inline_entries is None:
            df = self.with_matches(df, hostname, "_entries")
            trusted = array_contains("_entries.host", hostname)
            followable = size("_entries") > 0
        else:
            # The set lookup short-circuits for most hosts, avoiding a substring search for every entry.
            hosts = [entry for (entry,) in self.inline_entries]
            entries = nested_literal(hosts, "array<string>")
            trusted = hostname.isin(hosts)
            followable = let(
                hostname,
                lambda h: h.isin(hosts) | exists(entries, lambda e: h.contains(e)),
            )
        return df.withColumns({"trusted": trusted, "followable": followable}).drop(
            "_host", "_entries"
        )

    def keep_followable(self, df: DataFrame, host: Column) -> DataFrame:
        """Return the rows whose ``host`` is followable."""
        return (
            self.with_gates(df, host).filter("followable").drop("trusted", "followable")
        )

    def _matching_entries(self, texts: DataFrame) -> DataFrame:
        """Find the entries contained in each host. Hosts are short, so one pass handles a whitelist of any size."""
        return self.signatures.contained_in(texts, "_text")

    @cached_property
    def signatures(self) -> Signatures:
        """The entries indexed by their rarest q-grams, computed once and reused by all joins in a run."""
        return Signatures.of(self.table, self.TERM)
