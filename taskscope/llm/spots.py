"""Document fingerprints from spots: chains of content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words so common that any running text holds them; each starts a chain.
ANCHORS = ("the a an is was are be to of and in that it for on with as at by from or this "
           "der die das und ist in den von zu mit ein eine auf im nicht "
           "le la les des un une et est de du que qui dans pour sur "
           "el los las y en por con se su del al como").split()
CHAIN = 3
SPOT = "\x01"


def signatures(text: str | Column) -> Column:
    """The distinct spot signatures of a text, as sorted hashes.

    Case and everything but letters and digits are ignored. Each common word,
    and the start of the text, is a spot; its signature is the chain of the next
    three other words, or of fewer at the end. Where more than three words pass
    without a common one, each further word is a spot too, so every word of a text
    in any language is part of a signature. A null text counts as empty; a
    text without other words has no signature.
    """
    text = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    words = F.concat(F.lit(f"{SPOT} "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spots = F.regexp_replace(words, rf"(?<= )(?:{'|'.join(dict.fromkeys(ANCHORS))})(?= )", SPOT)
    # The first match reads three words after a spot; the next ones go on from there, word by word.
    spots = F.regexp_replace(
        spots, rf"((?:{SPOT}(?: [^ {SPOT}]++){{{CHAIN}}}|\G(?!\A) [^ {SPOT}]++))(?= [^ {SPOT}])", f"$1 {SPOT}")
    chains = F.regexp_extract_all(
        spots, F.lit(rf"{SPOT}(?=((?:[ {SPOT}]*+[^ {SPOT}]++){{1,{CHAIN}}}))"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, SPOT + " ", " ")))))


def fingerprint(signed: str | Column) -> Column:
    """Signatures as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(signed, lambda h: F.substring(F.hex(h.cast("long") + (1 << 32)), F.lit(-8), F.lit(8))), "")


def likeness(a: str, b: str) -> Column:
    """Shared part of all signatures of two texts; 1 if neither has any."""
    shared, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(shared / F.greatest(total - shared, F.lit(1)))


def similar_pairs(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (``a`` < ``b``) of rows whose ``likeness`` is at least ``least``.

    ``signed`` has ``id`` and ``signatures``. Equal fingerprints count as one,
    under their least id. Sets are partitioned by length so that a match lies in
    the same partition or the next; within these, two sets must share one of their
    first signatures, in an order that puts frequent ones last. Candidates are
    compared by length before their signatures are.
    """
    one = signed.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("id").alias("id")).withColumn("n", F.size("signatures"))
    counts = one.select(F.explode("signatures").alias("s")).groupBy("s").count()
    ranked = (one.select("id", "n", F.explode("signatures").alias("s")).join(counts, "s")
              .groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "s"))).alias("order")))
    band = F.floor(F.log(F.col("n")) / F.lit(-1.0) / F.log(F.lit(least))).cast("int")
    firsts = ranked.select("id", "n", band.alias("band"), F.explode(
        F.slice("order", 1, (F.col("n") - F.ceil(F.col("n") * F.lit(least)) + 1).cast("int"))).alias("o")).select("id", "n", "band", "o.s")
    reach = firsts.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    longer = F.greatest("x.n", "y.n") * F.lit(least) <= F.least("x.n", "y.n")
    either = ((F.col("x.band") == F.col("y.band")) & (F.col("x.s") == F.col("y.s")) & (F.col("x.id") != F.col("y.id")) & longer)
    pairs = reach.alias("x").join(firsts.alias("y"), either).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    return (pairs.join(one.select(F.col("id").alias("a"), F.col("signatures").alias("left")), "a")
            .join(one.select(F.col("id").alias("b"), F.col("signatures").alias("right")), "b")
            .withColumn("likeness", likeness("left", "right")).where(F.col("likeness") >= least).select("a", "b", "likeness"))


def fingerprint_texts(texts: DataFrame, *columns: str) -> DataFrame:
    """Each row packed as ``row``, with the signatures of every text column named, as ``of_<column>``."""
    return texts.select(F.struct("*").alias("row"), *[signatures(c).alias(f"of_{c}") for c in columns])
