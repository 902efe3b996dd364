"""I-Match fingerprints of documents, in DataFrame operations only.

Very common words say little about a document and very rare ones are often
noise. The lexicon therefore keeps terms within a band of inverse document
frequency. A document's distinct lexicon terms are sorted and hashed once for
each of several random subsets of the lexicon, so that a document changed in
some terms still agrees in the subsets without these terms. The subsets come in
four sizes, for documents of a few and of thousands of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table
from flowrank.session import cut_lineage

LEAST_SHARE, MOST_SHARE = 0.0002, 0.1   # of all documents that hold a lexicon term
DRAWS = 16                              # random orders of the lexicon
SIZES = (8, 32, 128, 512)               # a subset holds one in so many terms
_NONE = "0" * 8                         # stands for a subset without terms of the document


def terms(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"\s+"))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """Rows (term): hashes of the terms found in a share of documents within the band.

    A term needs two documents at least. There are at most as many terms as
    words in an average document, divided by ``least_share``.
    """
    total = docs.count()
    return (docs.select(F.explode(terms(F.col("text"))).alias("word")).filter("word <> ''")
            .groupBy(F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("docs"))
            .filter(F.col("docs").between(max(2, least_share * total), max(2, most_share * total))).select("term"))


def _subset_hashes(found: Column) -> Column:
    """One hash of eight digits for each lexicon subset, from the sorted terms."""
    def some(size: int, draw: int):
        return lambda t: F.pmod(F.shiftright(F.xxhash64(t, F.lit(draw)), 8), F.lit(size)) == 0

    def digits(part: Column) -> Column:
        return F.when(F.size(part) == 0, _NONE).otherwise(F.substring(F.lpad(F.hex(F.xxhash64(part)), 16, "0"), 1, 8))

    def hashes(draw: int) -> Column:  # each subset lies within the one before
        nested = F.filter(found, some(SIZES[0], draw))
        return F.transform(F.array(nested), lambda part: F.concat(
            digits(part), *[digits(F.filter(part, some(size, draw))) for size in SIZES[1:]]))[0]

    # A text whose few terms are in no subset is known by all of them together.
    return F.replace(F.concat(*[hashes(draw) for draw in range(DRAWS)]), F.lit(_NONE * DRAWS * len(SIZES)),
                     F.repeat(digits(found), DRAWS * len(SIZES)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes, among the subsets that hold terms of either document."""
    parts = F.expr(f"sequence(0, {DRAWS * len(SIZES) - 1})")
    pair = F.transform(parts, lambda i: F.struct(F.substring(a, i * 8 + 1, F.lit(8)).alias("a"),
                                                 F.substring(b, i * 8 + 1, F.lit(8)).alias("b")))
    held = F.filter(pair, lambda p: (p["a"] != _NONE) | (p["b"] != _NONE))
    same = F.size(F.filter(held, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(same.cast("double"), F.size(held)), F.lit(0.0)))


def add_fingerprints(docs: DataFrame, texts: dict[str, str], words: DataFrame, keys: list[str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column that ``texts`` maps to it.

    ``keys`` identify a row; ``words`` is the lexicon. Text columns are dropped.
    If ``docs`` is dealt out by one of the keys, nothing is shuffled.
    """
    names = list(texts)
    rest = [c for c in docs.columns if c not in names]
    each = docs.select(*rest, F.posexplode(F.array(*[
        F.struct(terms(F.col(c)).alias("words"), F.xxhash64(c).alias("whole")) for c in names])).alias("which", "text"))
    # The empty word keeps texts without lexicon terms in the join.
    rows = (each.select(*rest, "which", "text.whole", F.explode(F.concat("text.words", F.array(F.lit("")))).alias("word"))
            .withColumn("term", F.when(F.col("word") != "", F.xxhash64("word"))).drop("word")
            .join(F.broadcast(words.withColumn("kept", F.col("term"))), "term", "left")
            .filter("kept is not null or term is null"))
    found = rows.groupBy(*rest, "which").agg(F.sort_array(F.collect_set("kept")).alias("found"), F.max("whole").alias("whole"))
    # A text without lexicon terms is known by its whole wording only.
    prints = found.withColumn("print", F.when(F.size("found") == 0, F.repeat(
        F.substring(F.lpad(F.hex("whole"), 16, "0"), 1, 8), DRAWS * len(SIZES))).otherwise(_subset_hashes(F.col("found"))))
    return prints.groupBy(*rest).agg(*[F.max(F.when(F.col("which") == i, F.col("print"))).alias(texts[c])
                                       for i, c in enumerate(names)])


def imatch_fingerprints(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint), one per document.

    Equal texts have equal fingerprints. Null texts count as empty; repeated rows
    stay; other columns are ignored; an empty table gives no rows.
    """
    plain = cut_lineage(id_and_text(docs).withColumn("row", F.monotonically_increasing_id()))
    return add_fingerprints(plain, {"text": "fingerprint"}, lexicon(plain), ["row"]).select("doc_id", "fingerprint")


def _blocks(ids: DataFrame, count: int) -> Column:
    """A block number that rises with ``doc_id`` and splits the ids about evenly."""
    bounds = sorted(set(ids.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []

    def pick(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(F.col("doc_id") <= F.lit(int(bounds[mid])), pick(low, mid)).otherwise(pick(mid + 1, high))

    return pick(0, len(bounds))


def with_next_document(docs: DataFrame, blocks: int) -> DataFrame:
    """Each document beside the text of the next one by id; the first follows the last.

    Rows (block, place, doc_id, text, next_text, own). Texts are shuffled once,
    into blocks of neighbouring ids. The first document of a block is also
    in the block before, where ``own`` is false.
    """
    placed = docs.withColumn("block", _blocks(docs.select("doc_id"), blocks))
    # One row per block, so this window is small.
    firsts = placed.groupBy("block").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("block")
    also = firsts.select(F.col("first").alias("doc_id"), F.coalesce(
        F.lag("block").over(order), F.max("block").over(Window.partitionBy(F.lit(0)))).alias("before"))
    copies = (placed.join(F.broadcast(also), "doc_id", "left")
              .withColumn("at", F.explode(F.when(F.col("before").isNull(), F.array(F.struct("block", F.lit(0).alias("place"))))
                                          .otherwise(F.array(F.struct("block", F.lit(0).alias("place")),
                                                             F.struct(F.col("before").alias("block"), F.lit(1).alias("place"))))))
              .select("at.block", "at.place", "doc_id", "text"))
    within = Window.partitionBy("block").orderBy("place", "doc_id")
    return copies.withColumn("next_text", F.lead("text").over(within))


def edited_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, beside those of an edited text and of the next document.

    The edited text has its last half replaced by the start of the next document.
    """
    docs = id_and_text(read_table(spark, folder, "documents"))
    words = cut_lineage(lexicon(docs))
    blocks = min(1024, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (with_next_document(docs, blocks).withColumn("n_chars", F.length("text").cast("bigint"))
              .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half),
                                             F.coalesce(F.left("next_text", half), F.lit(""))))
              .withColumn("edited_sha256", F.sha2("edited", 256)).drop("next_text"))
    prints = add_fingerprints(edited, {"text": "fingerprint", "edited": "edited_fingerprint"}, words, ["block", "doc_id"])
    within = Window.partitionBy("block").orderBy("place", "doc_id")
    following = prints.withColumn("next_fingerprint", F.lead("fingerprint").over(within)).filter("place = 0")
    return following.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
