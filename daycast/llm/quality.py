"""Tell prose from junk by fixed rules and by how far a text strays from its language.

Every language has a reference made from all of its documents: how often each
class of characters occurs (small letters, white space, capitals, digits, symbols,
letters beyond ASCII, sentence marks) and how often its most common
words do. A document is kept if the Jensen-Shannon distance of its own histograms
to the reference stays below a limit. Short texts stray by chance, so each
comparison needs a least length.

Only built-in functions are used. A text is read twice and never shuffled; what
is compared are a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import new_job_dir

SPACE = r"\x20\x09-\x0D"
#: Fewer words than this, or more repeated words per hundred, fail a document whatever its histograms.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Common words of each language that are told apart.
COMMON_WORDS = 10
#: Largest distances to the reference, and the characters and words from which on they count.
CHARACTER_DISTANCE, LEAST_CHARACTERS = 0.25, 500
WORD_DISTANCE, LEAST_COMPARED_WORDS = 0.35, 100


def words(text: Column) -> Column:
    """The longest runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def with_repeated_words(rows: DataFrame, hashes: str = "hashes") -> DataFrame:
    """Add ``n_repeat_words``: the words in three-word windows that occur twice or more.

    ``hashes`` has a hash for each word. Once the windows' own hashes are sorted,
    equal ones stand side by side; texts without any need no sorting. Every step
    is a column of its own, since the next one looks at it for each element.
    """
    windows = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    rows = rows.withColumn("_grams", F.transform(windows, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))))
    placed = F.sort_array(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), placed)).drop("_grams")
    same = lambda x, i: F.coalesce(F.get("_placed", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("_placed", i + 1)["h"] == x["h"], F.lit(False))
    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_placed", same), lambda x: x["i"]))).drop("_placed")
    # A window counts as many words as lie before the next one, three at most.
    after = F.slice("_places", 2, F.greatest(F.size("_places") - 1, F.lit(0)))
    own = F.zip_with("_places", after, lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_places")


def measures(documents: DataFrame) -> DataFrame:
    """Counts and the histogram of character classes per document; ``hashes`` has one for each word."""
    rows = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    # Most characters are small letters; the others are told apart without them.
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    rows = rows.withColumn("hashes", hashes).withColumn("rest", F.regexp_replace("text", "[a-z]+", ""))
    rows = rows.withColumn("others", F.regexp_replace("rest", f"[{SPACE}]+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    count = lambda pattern: F.regexp_count("others", F.lit(pattern)).cast("long")
    blank = (F.length("rest") - F.length("others")).cast("long")
    rows = rows.select(
        "doc_id", "lang", "hashes", lines.alias("lines"), F.length("text").cast("long").alias("n_chars"), F.length("rest").alias("n_rest"), blank.alias("blank"),
        # Letters beyond ASCII take more than one byte.
        (F.octet_length("others") - F.length("others")).cast("long").alias("wide"), F.length("others").alias("n_others"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("capitals"), count("[0-9]").alias("digits"),
    )
    marks = F.greatest(F.col("n_others") - F.col("n_symbols") - F.col("capitals") - F.col("digits") - F.col("wide"), F.lit(0))
    classes = F.array(F.col("n_chars") - F.col("n_rest"), F.col("blank"), F.col("capitals"), F.col("digits"), F.col("n_symbols"), F.col("wide"), marks)
    return with_repeated_words(rows).select(
        "doc_id", "lang", "hashes", F.size("hashes").cast("long").alias("n_words"), (F.col("n_chars") - F.col("blank")).alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words", "n_chars", classes.alias("classes"),
    )


def common_words(documents: DataFrame) -> DataFrame:
    """``language`` and the hashes of its most common words, ``common``, for each language with a word."""
    said = documents.select("lang", F.explode(words(F.coalesce("text", F.lit("")))).alias("word"))
    counts = said.groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    first = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    return first.groupBy(F.col("lang").alias("language")).agg(F.array_sort(F.collect_list(F.xxhash64("word"))).alias("common"))


def distance(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of counts, from 0 to 1."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    gain = F.zip_with(a, b, lambda x, y: _both(F.try_divide(x, total(a)), F.try_divide(y, total(b)), part))
    return F.sqrt(F.greatest(F.aggregate(gain, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)) / 2)


def _both(p: Column, q: Column, part) -> Column:
    return part(p, (p + q) / 2) + part(q, (p + q) / 2)


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is ``kept``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in three-word windows that the text has twice or
    more). ``base_failed``: too few words or too many repeated ones.
    ``character_distance`` and ``word_distance`` compare the document with its
    language; they are null, and decide nothing, for texts that are too short. A null language is one of its own. Null and
    empty texts have no words and are not kept. Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    folder = new_job_dir(spark, "quality")
    common_words(documents).write.parquet(f"{folder}/common")
    # Stored tables have a known size: those of a usual number of languages are sent to every task.
    listed = spark.read.parquet(f"{folder}/common")
    measured = measures(documents).join(listed, F.col("lang").eqNullSafe(F.col("language")), "left")
    times = F.transform("common", lambda w: (F.size("hashes") - F.size(F.array_remove("hashes", w))).cast("long"))
    measured.withColumn("times", times).drop("hashes", "common", "language").write.parquet(f"{folder}/measures")
    rows = spark.read.parquet(f"{folder}/measures")
    each = lambda name, n: [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for i in range(n)]
    sums = rows.where("times is not null").groupBy(F.col("lang").alias("language")).agg(*each("classes", 7), *each("times", COMMON_WORDS), F.sum("n_words").alias("all_words"))
    whole = lambda name, n: F.filter(F.array(*[F.col(f"{name}{i}") for i in range(n)]), lambda x: x.isNotNull())
    references = sums.select("language", whole("classes", 7).alias("all_classes"), whole("times", COMMON_WORDS).alias("all_times"), "all_words")
    references.write.parquet(f"{folder}/references")
    joined = rows.join(spark.read.parquet(f"{folder}/references"), F.col("lang").eqNullSafe(F.col("language")), "left")
    rest = lambda times, n: F.concat(times, F.array(F.col(n) - F.aggregate(times, F.lit(0).cast("long"), lambda s, x: s + x)))
    characters = F.when(F.col("n_chars") >= LEAST_CHARACTERS, distance(F.col("classes"), F.col("all_classes")))
    spoken = F.when(F.col("n_words") >= LEAST_COMPARED_WORDS, distance(rest(F.col("times"), "n_words"), rest(F.col("all_times"), "all_words")))
    judged = joined.withColumn("character_distance", characters).withColumn("word_distance", spoken)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    alike = (F.coalesce("character_distance", F.lit(0.0)) <= CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= WORD_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & alike).alias("kept"), "character_distance", "word_distance")
