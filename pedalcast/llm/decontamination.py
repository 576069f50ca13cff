"""Benchmark decontamination: benchmark items in documents, also with other numbers, names and units.

Texts become templates: a word with a digit, a capitalised word and a unit of measure each give way to a
placeholder.  Runs of template words of documents and benchmark items are joined by hash.  Where enough
of an item meets a document in one place, the words behind the placeholders are compared: a changed
question replaces each value by the same other value throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.session import materialize

# Units of measure and currencies that a changed question may swap.
UNITS = (
    "mm cm m km in ft yd mi inches feet miles metres meters kilometres kilometers g kg mg lb lbs oz grams kilograms pounds "
    "ml l litres liters gallons s sec min h hr hours minutes seconds days weeks months years km/h mph % percent $ € £ dollars euros cents"
)
_NUMBER, _NAME, _UNIT = "#", "^", "@"
_CUT = "split(trim(text), '\\\\s+')"


def _template(word: str) -> str:
    """SQL for the template of one word: its placeholder, or its letters in lower case."""
    units = ", ".join(f"'{x}'" for x in UNITS.split())
    return f"if({word} rlike '[0-9]', '{_NUMBER}', if({word} rlike '^[^\\\\p{{L}}]*\\\\p{{Lu}}', '{_NAME}', if({word} in ({units}), '{_UNIT}', {word})))"


def _windows(texts: DataFrame, id_column: str, window: int) -> DataFrame:
    """A row for every run of ``window`` template words: id, place and hash."""
    starts = f"if(size(w) >= {window}, sequence(1, size(w) - {window - 1}), array())"
    hashes = f"transform(array(transform({_CUT}, x -> {_template('x')})), w -> transform({starts}, i -> xxhash64(slice(w, i, {window}))))[0]"
    return texts.select(id_column, F.posexplode(F.expr(hashes)).alias("place", "hash"))


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5, small: int = 2_000_000
) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, coverage, changed.

    ``coverage`` is the share of the item's words that lie in runs of ``window`` words which meet the document
    in one place; items reach the given share, and their placeholders stand for the same words throughout.  Words
    inserted, dropped or changed between the runs may move them by up to ``window`` words against each other.
    ``changed`` counts the placeholder values that differ from the item's.  Items with fewer words
    than ``window`` are not searched, nor are runs with more placeholders than words.  Up to ``small``
    benchmark runs are broadcast; more are joined by a shuffle.  Null and empty texts hold nothing;
    repeated rows give one result; other columns are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text"))
    literal = f"size(filter(w, x -> x NOT IN ('{_NUMBER}', '{_NAME}', '{_UNIT}')))"
    dense = f"transform(array(transform({_CUT}, x -> {_template('x')})), v -> transform(sequence(1, greatest(1, size(v) - {window - 1})), i -> transform(array(slice(v, i, {window})), w -> {literal})[0]))[0]"
    known = _windows(items, "item_id", window)
    known = known.join(items.select("item_id", F.posexplode(F.expr(dense)).alias("place", "words")), ["item_id", "place"])
    known = materialize(known.where(f"2 * words >= {window}").withColumnRenamed("place", "item_place"))
    inside = "size(array_distinct(flatten(transform({0}, x -> sequence({1}, {1} + {2})))))"
    total = known.groupBy("item_id").agg(F.collect_set("item_place").alias("runs"))
    total = total.select("item_id", F.expr(inside.format("runs", "x", window - 1)).alias("total"))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    few = known.count() <= small
    met = _windows(docs, "doc_id", window).join(F.broadcast(known) if few else known, "hash")
    # Two overlapping rows of bins: offsets that differ by no more than ``window`` share a bin in one of them.
    met = met.withColumn("shift", F.col("place") - F.col("item_place"))
    bins = [F.struct(F.lit(k).alias("row"), F.floor((F.col("shift") + k * window) / (2 * window)).alias("bin")) for k in (0, 1)]
    met = met.select("doc_id", "item_id", F.struct("item_place", "shift").alias("run"), F.explode(F.array(*bins)).alias("spot"))
    met = met.groupBy("doc_id", "item_id", "spot").agg(F.collect_set("run").alias("runs")).join(total, "item_id")
    met = met.withColumn("coverage", F.expr(inside.format("runs", "x.item_place", window - 1)) / F.col("total"))
    met = materialize(met.where(F.col("coverage") >= coverage).select("doc_id", "item_id", "runs", "coverage"))

    few = met.count() <= small
    both = docs.withColumn("doc", F.split(F.trim("text"), r"\s+")).drop("text").join(F.broadcast(met) if few else met, "doc_id")
    both = both.join(items.withColumn("item", F.split(F.trim("text"), r"\s+")).drop("text"), "item_id")
    bare = "regexp_replace(lower({}), '[^\\\\p{{L}}\\\\p{{N}}]+$', '')"
    slots = f"""
        array_distinct(filter(
            flatten(transform(runs, r -> transform(sequence(r.item_place, r.item_place + {window - 1}), i ->
                if({_template('item[i]')} IN ('{_NUMBER}', '{_NAME}', '{_UNIT}'),
                    struct({bare.format('item[i]')} AS was, {bare.format('doc[i + r.shift]')} AS now), null)))),
            s -> s IS NOT NULL))"""
    both = both.select("doc_id", "item_id", "coverage", F.expr(slots).alias("slots"))
    steady = both.where("size(array_distinct(transform(slots, s -> s.was))) >= 0.9 * size(slots)")
    changed = F.size(F.filter("slots", lambda s: s["was"] != s["now"]))
    best = F.max(F.struct("coverage", (-changed).alias("kept"))).alias("best")
    return steady.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.coverage", (-F.col("best.kept")).alias("changed"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; same columns."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of ``benchmark`` found in all ``documents``."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
