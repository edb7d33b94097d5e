"""Quality rules for texts: fixed base rules and a learned decision list, all as Spark expressions.

The decision list is learned by sequential covering. A rule starts empty and takes the threshold on a
statistic that best separates low-quality from good documents, then the next within what is left, and
so on; afterwards thresholds that do not help on documents set aside are pruned. Documents that a rule
covers are taken away and the next rule is grown. The result is an ordered list of readable conditions
that compiles to one conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.language import sampled

WINDOW = 5
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
RATIOS = ["symbol_share", "repeat_share", "dup_line_share", "word_length", "upper_share", "digit_share", "mark_share"]


class Threshold(NamedTuple):
    """One condition of a rule: ``statistic`` at least, or below, ``value``."""

    statistic: str
    at_least: bool
    value: float

    def column(self) -> Column:
        found = F.col(self.statistic)
        return found >= self.value if self.at_least else found < self.value


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and shares of every whole text, one row per row of ``documents``.

    ``n_repeat_words`` counts the words inside five-word windows that stand twice or more in the text;
    ``n_dup_lines`` the lines with a word that equal an earlier line. A null or empty text has zeros, a
    null id stays null, repeated rows stay apart and other columns are ignored.
    """
    text_ = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), text_.alias("text"))
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), 1)
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id",
        F.transform(words, lambda w: F.xxhash64(w)).alias("h"),
        lines.alias("lines"),
        F.length(F.translate("text", _SPACES, "")).alias("word_chars"),
        _removed(F.col("text"), _SYMBOLS).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("upper"),
        F.regexp_count("text", F.lit(r"\p{N}")).alias("digits"),
        F.regexp_count("text", F.lit(r"[!?]")).alias("marks"),
    )
    at = lambda i: F.get("h", i)
    window = lambda i: F.struct(F.xxhash64(*(at(i + k) for k in range(WINDOW))).alias("w"), i.alias("at"))
    starts = F.when(F.size("h") >= WINDOW, F.sequence(F.lit(0), F.size("h") - WINDOW))
    rows = rows.withColumn("s", F.sort_array(F.transform(starts, window)))
    beside = lambda x, i: F.get("s", i)["w"].eqNullSafe(x["w"])
    repeated = F.filter("s", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    rows = rows.withColumn("r", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.transform("r", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("r", i + 1) - x, F.lit(WINDOW))))
    n_words, chars = F.size("h"), F.greatest("word_chars", F.lit(1))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return rows.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
        n_repeat.cast("long").alias("n_repeat_words"),
        share(F.col("n_symbols"), chars).alias("symbol_share"),
        share(n_repeat, n_words).alias("repeat_share"),
        share(dup_lines, F.size("lines")).alias("dup_line_share"),
        share(chars, n_words).alias("word_length"),
        share(F.col("upper"), chars).alias("upper_share"),
        share(F.col("digits"), chars).alias("digit_share"),
        share(F.col("marks"), chars).alias("mark_share"),
    )


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _covers(rule: list[Threshold], row: dict) -> bool:
    return all((row[t.statistic] >= t.value) == t.at_least for t in rule)


def _precision(rule: list[Threshold], rows: list[dict]) -> float:
    """Share of low quality among the covered rows, drawn towards a half when they are few."""
    hit = [row["low"] for row in rows if _covers(rule, row)]
    return (sum(hit) + 1) / (len(hit) + 2)


def _best_threshold(rows: list[dict]) -> Threshold | None:
    """The threshold whose covered side gains most: low-quality rows kept times precision gained."""
    low, count = sum(row["low"] for row in rows), len(rows)
    best, gain = None, 1e-9
    for statistic in RATIOS:
        ordered = sorted((row[statistic], row["low"]) for row in rows)
        below = 0
        for i, (value, is_low) in enumerate(ordered):
            if i and value > ordered[i - 1][0]:
                for at_least, hits, covered in ((True, low - below, count - i), (False, below, i)):
                    found = hits * ((hits + 1) / (covered + 2) - low / count)
                    if found > gain:
                        gain, best = found, Threshold(statistic, at_least, (value + ordered[i - 1][0]) / 2)
            below += is_low
    return best


def _grow(rows: list[dict]) -> list[Threshold]:
    rule: list[Threshold] = []
    while len(rule) < 4 and not all(row["low"] for row in rows):
        threshold = _best_threshold(rows)
        if threshold is None:
            break
        rule.append(threshold)
        rows = [row for row in rows if _covers([threshold], row)]
    return rule


def learn(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int = 10_000,
    most_rules: int = 8,
    least_precision: float = 0.9,
) -> list[list[Threshold]]:
    """An ordered decision list for low quality, from documents and labels (``doc_id``, ``quality``).

    Learns from about ``most_documents`` labelled documents, a third of them for pruning. Rules below
    ``least_precision`` on those are not taken. Null labels are left out; with no labels the list is
    empty and rejects nothing.
    """
    wanted = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("q")).filter("q is not null")
    wanted = F.broadcast(sampled(wanted, "id", most_documents))  # bounded by most_documents
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = texts.join(wanted, F.col("doc_id") == F.col("id"), "left_semi")
    rows = statistics(labelled).join(wanted, F.col("doc_id") == F.col("id"))
    rows = rows.select("doc_id", (F.col("q") == 0).cast("int").alias("low"), *RATIOS).orderBy("doc_id", *RATIOS)
    rows = [row.asDict() for row in rows.collect()]
    growing = [row for i, row in enumerate(rows) if i % 3]
    pruning = [row for i, row in enumerate(rows) if not i % 3]
    rules: list[list[Threshold]] = []
    while len(rules) < most_rules and sum(row["low"] for row in growing) >= 3:
        rule = _grow(growing)
        while len(rule) > 1 and _precision(rule[:-1], pruning) >= _precision(rule, pruning):
            rule = rule[:-1]
        if not rule or _precision(rule, pruning + growing) < least_precision:
            break
        rules.append(rule)
        growing = [row for row in growing if not _covers(rule, row)]
        pruning = [row for row in pruning if not _covers(rule, row)]
    return rules


def verdict(rules: list[list[Threshold]]) -> Column:
    """Number of the first rule that a document breaks, from 1; 0 if it breaks none."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        condition = F.lit(True)
        for threshold in rule:
            condition = condition & threshold.column()
        found = F.when(condition, F.lit(number)).otherwise(found)
    return found
