"""Quality rules as a bitmask ledger.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one integer whose bit k says that rule k failed. A policy is a
named set of rules: applying it is one bitwise test, so documents can be judged
again under another policy, and each rule's own effect reported, without
reading the texts a second time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.statistics import STATISTICS, text_statistics


def measure_text(text: Column) -> Column:
    """A struct with every statistic of a text."""
    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.StructArray.from_arrays([pa.array(found[name]) for name in STATISTICS], list(STATISTICS))
    return measure(text)


#: name -> test that a document fails, over the measurements; a rule's bit is its place here, so
#: new rules go to the end and stored ledgers stay readable
RULES = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeats_itself": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "emphasis_marks": lambda m: 100 * m["n_marks"] > 60 * m["n_words"],
    "shouting": lambda m: 100 * m["n_upper"] > 60 * (m["n_upper"] + m["n_lower"]),
    "echoed_words": lambda m: 100 * m["n_echo_words"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "endless_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}


def rule_mask(rules) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


BASE_MASK = rule_mask(["too_few_words", "repeats_itself"])


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules that reject a document."""
    version: str
    rules: tuple[str, ...]

    def keeps(self, failed: Column) -> Column:
        return failed.bitwiseAND(F.lit(rule_mask(self.rules)).cast("long")) == 0


LENGTH_ONLY = Policy("1", ("too_few_words", "repeats_itself"))
STANDARD = Policy("2", tuple(RULES))


def failed_rules(measured: Column) -> Column:
    """The failure bits of a struct of measurements."""
    bits = [F.when(test(measured), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long"))
            for k, test in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, the measurements and ``failed_rules``.

    A null or empty text has all measurements 0 and fails ``too_few_words``.
    Repeated rows stay repeated, and columns other than doc_id and text are
    not read.
    """
    measured = documents.select("doc_id", measure_text(F.col("text")).alias("m"))
    return measured.select("doc_id", *(F.col("m")[name].alias(name) for name in STATISTICS),
                           failed_rules(F.col("m")).alias("failed_rules"))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with ``kept`` and the ``policy`` version that decided it."""
    return (ledger.withColumn("kept", policy.keeps(F.col("failed_rules")))
            .withColumn("policy", F.lit(policy.version)))


def keep_good(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that the policy keeps, with all their columns unchanged."""
    return documents.where(policy.keeps(failed_rules(measure_text(documents["text"]))))


def ablation_report(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only it rejects.

    The second figure is what dropping the rule would let in. The ledger is
    first counted by its failure bits, of which there are at most 2^rules.
    """
    mask = F.lit(rule_mask(policy.rules)).cast("long")
    counted = (ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits"))
               .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"),
                                         F.lit(rule_mask([name])).cast("long").alias("bit"))
                                for name in policy.rules))).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counted.select("bits", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0))
                 .alias("rejected_by_it_alone")))
