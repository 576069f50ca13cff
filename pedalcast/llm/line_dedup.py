"""Line deduplication: lines that differ by an edit, found by a segment-partition join.

If two lines are within one edit and one is cut into two segments, one segment occurs unchanged in the
other, at its place or moved by one.  So every line files its segments under its length, and looks up the
substrings that could match segments of lines of its own length or one less.  Where many lines share a
segment, the other one is cut again.  What meets is verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components
from pedalcast.session import settle


CROWD = 16  # lines that may share a key before their differing part is cut again


def _halves(low: str, high: str, moved: str) -> str:
    """SQL for the two ways to cut the part of a line that may differ: structs of low, high and key.

    The part lies between the places ``low`` and ``high`` of a line of ``n - moved`` characters.  One edit is in one
    half of it, so the key is a hash of all characters outside that half.  A line that is longer by one
    (``moved`` = 1) has one character more inside.
    """
    middle = f"int(({low} + {high}) div 2)"
    key = "xxhash64(n - {m}, {a}, {b}, substr(line, 1, {a}), substr(line, {b} + {m} + 1))"
    cuts = [(low, middle), (middle, high)]
    return ", ".join(f"struct({a} AS low, {b} AS high, {key.format(m=moved, a=a, b=b)} AS key)" for a, b in cuts)


def _meetings(spots: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of lines that share a key, with crowded keys refined until few lines share each.

    ``spots`` holds id, moved, low, high and key.  Lines with a common half can be many without being within an
    edit of each other; they are told apart by cutting the other half again.  Lines that differ in one given
    character are no more than there are characters, so the cuts end there.
    """
    pairs = None
    while True:
        done = f"members <= {CROWD} OR high - low <= 1"
        filed = spots.where(f"moved = 0 AND ({done})").select("key", "id")
        sought = spots.where(done).select("key", F.col("id").alias("other"), "moved")
        met = filed.join(sought, "key").where("id < other OR (moved = 1 AND id <> other)")
        met = settle(met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
        pairs = met if pairs is None else pairs.union(met)
        crowded = spots.where(f"NOT ({done})")
        if not crowded.take(1):
            return pairs.distinct()
        cut = crowded.drop("key", "members").join(texts, "id").withColumn("n", F.char_length("line"))
        spots = _shared(cut.select("id", "moved", F.expr(f"inline(array({_halves('low', 'high', 'moved')}))")))


def _shared(spots: DataFrame) -> DataFrame:
    """The rows whose key another line has too, with the number of rows that have it."""
    members = spots.groupBy("key").agg(F.count("*").alias("members"), F.min("moved").alias("least"))
    return settle(spots.join(members.where("members > 1 AND least = 0").drop("least"), "key"))


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether the texts of two columns are within ``edits`` edits of each other.

    Only a diagonal band of the distance matrix is kept.  One step takes the next character of ``b`` and
    updates the whole band at once: ``up`` and ``down`` hold the cells that differ from their
    neighbour by +1 and -1, as the bits of a number, and ``cost`` follows the band's last diagonal.
    """
    width = 2 * edits + 2
    top, mask = width - 1, (1 << width) - 1
    first = f"i - {top - edits}"
    same = " | ".join(f"if(get(p.a, {first} + {bit}) <=> get(p.b, i), {1 << bit}, 0)" for bit in range(width))
    # Bits of equal characters, then of the diagonal steps without cost, then of both differences.
    steps = f"""
        transform(array(named_struct('a', split({a}, ''), 'b', split({b}, ''))), p -> aggregate(
            sequence(0, size(p.b) - 1),
            named_struct('up', {((1 << (edits + 1)) - 1) << (width - edits - 1)}, 'down', 0, 'cost', {edits}),
            (v, i) -> if(v.cost > {3 * edits + 1}, v, transform(
                transform(array({same}), e -> named_struct('e', e, 'd', ((((e & v.up) + v.up) ^ v.up) | e | v.down) & {mask})),
                x -> named_struct(
                    'up', ((x.d & v.up) | ~(shiftright(x.d, 1) | v.down | ~(x.d | v.up))) & {mask},
                    'down', shiftright(x.d, 1) & (v.down | ~(x.d | v.up)) & {mask},
                    'cost', v.cost + if(i < size(p.a) - {edits},
                        int((x.d & {1 << top}) = 0),
                        int(((v.down | ~(x.d | v.up)) & shiftright({1 << (top - 1)}, i - size(p.a) + {edits})) <> 0)
                        - int((x.d & v.up & shiftright({1 << (top - 1)}, i - size(p.a) + {edits})) <> 0))
                ))[0]),
            v -> v.cost <= {edits}))[0]"""
    return F.expr(f"abs(char_length({a}) - char_length({b})) <= {edits} AND {steps.strip()}")


def line_classes(docs: DataFrame, min_length: int = 30) -> DataFrame:
    """Classes of equal and nearly equal lines: doc_id, line (from 0), class (its first line), length.

    One row for every line of ``text`` that holds more than white space.  Lines of ``min_length``
    characters or more belong together if one edit turns one into the other, directly or
    through other lines; shorter ones only if they are equal.  ``class`` is the smallest (doc_id, place)
    of its lines.  Lines are told apart by 64-bit hashes.  Null and empty texts have no lines; repeated rows share their lines' places;
    an empty table gives no rows; other columns are left out.
    """
    cut = "inline(transform(split(text, '\n'), (x, i) -> struct(i AS place, x AS line, char_length(x) AS n, xxhash64(x) AS id)))"
    lines = docs.select(F.col("doc_id").cast("long"), F.expr(cut)).where("trim(line) <> ''")
    halves = F.expr(f"transform(array({_halves('0', 'n', '0')}, {_halves('0', '(n - 1)', '1')}), x -> x.key)")
    marks = settle(lines.select("doc_id", "place", "n", "id", F.when(F.col("n") >= min_length, halves).alias("keys")))

    # Equal lines go through as one, the first of them.
    firsts = marks.groupBy("id").agg(F.min(F.struct("doc_id", "place")).alias("class"), F.first("keys").alias("keys"), F.first("n").alias("n"))
    firsts = settle(firsts)
    spots = firsts.select("id", "n", F.posexplode("keys").alias("cut", "key")).withColumn("moved", F.expr("int(cut div 2)"))
    low, high = "if(cut % 2 = 0, 0, int((n - moved) div 2))", "if(cut % 2 = 0, int((n - moved) div 2), n - moved)"
    spots = _shared(spots.select("id", "moved", F.expr(low).alias("low"), F.expr(high).alias("high"), "key"))

    # Each text is read at its first place, so a very common line does not gather in one task.
    wanted = firsts.join(spots.select("id").distinct(), "id").select(F.col("id").alias("known"), F.col("class.doc_id").alias("doc"), F.col("class.place").alias("at"))
    first = (F.col("id") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("place") == F.col("at"))
    texts = settle(lines.join(wanted, first).groupBy("id").agg(F.first("line").alias("line")))
    pairs = _meetings(spots, texts).join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    groups = connected_components(pairs.where(within_edits("left", "right", 1)).select("a", "b"))

    firsts = firsts.select("id", "class").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = firsts.groupBy("component").agg(F.min("class").alias("class"))
    classes = firsts.select("id", "component").join(least, "component").select("id", "class")
    return marks.join(classes, "id").select("doc_id", F.col("place").alias("line"), "class", F.col("n").alias("length"))


def _is_first() -> Column:
    return F.col("class.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("class.place") == F.col("line"))


def _runs(text: str, words: int) -> str:
    """SQL for the distinct runs of ``words`` words of a text, hashed to 32 bits; a shorter text is one run."""
    cut = f"filter(split(translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \\\\x09-\\\\x0D]+'), x -> x <> '')"
    runs = f"transform(sequence(1, greatest(1, size(w) - {words - 1})), i -> hash(slice(w, i, {words})))"
    return f"transform(array({cut}), w -> if(size(w) > 0, array_distinct({runs}), array()))[0]"


def _near_copies(texts: DataFrame, cuts: DataFrame, words: int, percent: int) -> DataFrame:
    """The doc_id of each document that is a near copy of its ``source``, with that one's repeated lines and without.

    Only the hashed runs of copies and sources travel to each other; each text is read once.
    """
    sources = cuts.where("source IS NOT NULL").select(F.col("source").alias("doc_id")).distinct().withColumn("wanted", F.lit(True))
    roles = cuts.join(sources, "doc_id", "full").where("wanted OR source IS NOT NULL")
    rest = F.expr(f"if(wanted AND repeated_lines IS NOT NULL, {_runs(_KEPT, words)}, null)").alias("rest")
    runs = settle(texts.join(roles, "doc_id").select("doc_id", "source", "wanted", F.expr(_runs("text", words)).alias("own"), rest))
    sources = runs.where("wanted").select(F.col("doc_id").alias("source"), F.col("own").alias("whole"), "rest")
    near = "size(array_intersect(own, {0})) > 0 AND 100 * size(array_intersect(own, {0})) >= {1} * size(array_union(own, {0}))"
    both = f"{near.format('whole', percent)} AND (rest IS NULL OR ({near.format('rest', percent)}))"
    return settle(runs.select("doc_id", "source", "own").join(sources, "source").where(both).select("doc_id").distinct())


_KEPT = "array_join(filter(split(text, '\n'), (x, i) -> NOT array_contains(repeated_lines, i)), '\n')"


def drop_repeated_lines(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the lines whose class has an earlier line in the corpus; same columns.

    Only a near copy of one earlier document stays as it is, for document deduplication to drop as a whole.
    It is compared with the document that most of its repeated text comes from: their sets of runs of
    ``words`` words have a Jaccard similarity of ``percent`` or more, also when that document loses repeated
    lines of its own.  A document of repeated lines alone keeps an empty text.  ``n_chars`` follows the text.
    """
    repeated = line_classes(docs).where(~_is_first()).groupBy("doc_id", F.col("class.doc_id").alias("source"))
    repeated = repeated.agg(F.collect_set("line").alias("lines"), F.sum("length").alias("length"))
    source = F.max(F.when(F.col("source") != F.col("doc_id"), F.struct("length", (-F.col("source")).alias("first"))))
    cuts = repeated.groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("repeated_lines"), (-source["first"]).alias("source"))
    cuts = settle(cuts)
    # The columns of ``docs`` travel in a struct, so that none can clash with those of the cuts.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))
    near = _near_copies(rows.select("doc_id", "text"), cuts, words, percent)
    rows = rows.join(cuts.join(near, "doc_id", "left_anti").select("doc_id", "repeated_lines"), "doc_id", "left")
    cut = F.col("repeated_lines").isNotNull()
    changed = {"text": F.when(cut, F.expr(_KEPT)).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.char_length(F.expr(_KEPT))).otherwise(F.col("rest.n_chars"))
    return rows.select(*(changed.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of all ``documents`` with the first line of its class, and whether it is that one."""
    classes = line_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    place = [F.col("class.doc_id").alias("class_doc_id"), F.col("class.place").alias("class_line")]
    return classes.select("doc_id", "line", *place, _is_first().alias("kept"))
