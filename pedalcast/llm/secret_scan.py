"""Secret scans: a random forest that tells credentials from other random-looking strings.

Candidates are long words with digits.  Labelled findings teach the forest what reviewers confirmed and
what they dismissed, from a candidate's length, its changes between letters, digits and signs, how much of
it common words cover, where it was found and which words stand beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import materialize

# Common words and syllables; strings that they cover are rarely random.
DICTIONARY = (
    "the and ing ion ent for tion that with ver ter ate all est her ers con pro com the test data user name file image index "
    "value model table string number version example config default content server client"
)
# Words beside a secret, and words beside strings that only look like one.
TELLING = "password passwd secret token api apikey key auth credential bearer private access"
HARMLESS = "commit sha sha1 sha256 md5 checksum hash digest uuid id ref version card phone isbn order"
PLACES = "test example sample mock fixture doc"
FEATURES = ["length", "changes", "digits", "capitals", "distinct", "covered", "telling", "harmless", "sample_path", "assigned"]
_NAMED = f"(?i:{'|'.join(TELLING.split())})[\"']?"
# A long run of letters, digits and signs, or any value right behind ``name=`` or ``name:``.
_VALUE = f"[A-Za-z0-9+/_-]{{16,}}|(?<={_NAMED}[=:][\"']?)[^\\s\"',;&<>]{{6,}}"


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """Strings that could be secrets: doc_id, place (word number), word, before, after, path.

    These are all runs of 16 or more letters, digits and signs, and shorter values assigned to a telling name, be it
    as ``name=value`` or with spaces.  A word of the text can hold several.  ``before`` holds the two words before
    it and what its own word says in front of it.  Null and empty texts have none; repeated rows are listed each.
    """
    words = F.split("text", r"\s+")

    def in_word(x: F.Column, i: F.Column, w: F.Column) -> F.Column:
        last = F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1))
        alone = (F.char_length(x) >= 6) & last.rlike(f"{_NAMED} ?[=:]$")
        values = F.when(x.rlike(_VALUE), F.regexp_extract_all(x, F.lit(_VALUE), F.lit(0))).when(alone, F.array(x))

        def described(value: F.Column) -> F.Column:
            before = F.lower(F.concat_ws(" ", last, F.call_function("substring_index", x, value, F.lit(1))))
            return F.struct(i.alias("place"), value.alias("word"), before.alias("before"), F.lower(F.coalesce(F.get(w, i + 1), F.lit(""))).alias("after"))

        return F.transform(F.coalesce(values, F.array().cast("array<string>")), described)

    # The split text is bound to a variable, so that it is cut into words once.
    found = F.transform(F.array(words), lambda w: F.flatten(F.transform(w, lambda x, i: in_word(x, i, w))))[0]
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.lower(path), F.lit("")).alias("path"), F.inline(found))


def _featured(found: DataFrame) -> DataFrame:
    def any_of(words: str) -> str:
        return "(^|[^a-z])(" + "|".join(words.split()) + ")([^a-z]|$)"

    n = F.char_length("word")

    def left(pattern: str) -> F.Column:
        return n - F.char_length(F.regexp_replace("word", pattern, ""))

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace("word", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "[^aA0]+", "-")
    return found.withColumns(
        {
            "length": n.cast("double"),
            "changes": (F.char_length(kinds) - 1) / n,
            "digits": left("[0-9]") / n,
            "capitals": left("[A-Z]") / n,
            "distinct": F.size(F.array_distinct(F.split(F.lower("word"), ""))) / n,
            "covered": left("(?i)" + "|".join(sorted(set(DICTIONARY.split()), key=lambda x: (-len(x), x)))) / n,
            "telling": F.col("before").rlike(any_of(TELLING)).cast("double"),
            "harmless": (F.col("before").rlike(any_of(HARMLESS)) | F.col("after").rlike(any_of(HARMLESS))).cast("double"),
            "sample_path": F.col("path").rlike(PLACES.replace(" ", "|")).cast("double"),
            "assigned": F.col("before").rlike("[=:][\"' ]*$").cast("double"),
        }
    )


def fit_scanner(findings: DataFrame, max_rows: int = 10_000, trees: int = 40) -> PipelineModel:
    """Train the forest on findings (word, before, after, path) with a 0/1 ``is_secret``.

    About ``max_rows`` findings are used, drawn by a hash of the word, and laid out in one sorted partition,
    so that the same findings give the same forest on any cluster.
    """
    findings = findings.where("is_secret IS NOT NULL AND word IS NOT NULL")
    share = min(1.0, max_rows / max(1, findings.count()))
    chosen = findings.where(F.pmod(F.xxhash64("word", "before"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = _featured(chosen.fillna("", ["before", "after", "path"])).select(F.col("is_secret").cast("double").alias("label"), *FEATURES)
    rows = materialize(rows.repartition(1).sortWithinPartitions("label", *FEATURES))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel, path: str = "source") -> DataFrame:
    """All candidates of all documents with the forest's verdict: doc_id, place, word, probability, is_secret.

    ``path`` names the column that says where a text comes from.
    """
    scored = model.transform(_featured(candidates(docs, path)))
    probability = vector_to_array("probability")[1]
    return scored.select("doc_id", "place", "word", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
