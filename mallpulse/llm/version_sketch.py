"""Fingerprints that tell which paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table. The digest of every
paragraph is added by exclusive or to one cell in each of three parts.
Subtracting the tables of two versions cancels what they share. A cell left
with a single digest is known by the check bits in it; taking that digest out
of its other cells frees further ones, until all differing digests are
recovered. If that fails, larger tables are tried, over sections of the
digests. Sections come from halving the sets again and again, so a long text
costs in proportion to its length and its logarithm. Everything runs as
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Paragraphs end at line breaks; longer ones are cut into pieces of so many characters.
PIECE_CHARS = 200

PARTS = 3
CELLS = 8
ROUNDS = 10

# Sizes of a part to try after the fingerprint's own, and about how many digests a section holds.
LARGER_CELLS = (16, 64, 256, 1024)
SECTION_DIGESTS = 12

CHECK_BITS = (1 << 20) - 1


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _xor(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, lambda x, y: x.bitwiseXOR(y))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest.bitwiseAND(F.lit(~CHECK_BITS))).bitwiseAND(F.lit(CHECK_BITS))


def _cell(digest: Column, part: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(part)), F.lit(cells))


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: 44 bits of hash and 20 bits that check them."""
    pieces = F.array_distinct(F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0)))
    return F.transform(pieces, lambda p: _bind(
        F.xxhash64(p).bitwiseAND(F.lit(~CHECK_BITS)), lambda h: h.bitwiseOR(_check(h))))


def sketch(keys: Column, cells: int = CELLS) -> Column:
    """The table of a set of digests: ``PARTS`` parts of ``cells`` cells, one after another."""
    return F.concat(*[F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda c: _xor(
        F.filter(keys, lambda k: _cell(k, part, cells) == c), F.lit(0).cast("bigint"))) for part in range(PARTS)])


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def recovered(difference: Column, cells: int = CELLS) -> Column:
    """Digests that two sets don't share, from their subtracted tables; null if some can't be recovered."""
    def parts(table: Column) -> list[Column]:
        return [F.slice(table, 1 + part * cells, cells) for part in range(PARTS)]

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.concat(*[F.filter(own, lambda x, c: (x != 0) & (
            x.bitwiseAND(F.lit(CHECK_BITS)) == _check(x)) & (_cell(x, part, cells) == c))
            for part, own in enumerate(parts(state["table"]))]))
        return _bind(single, lambda s: F.when(F.size(s) == 0, state).otherwise(F.struct(
            F.concat(*[F.transform(own, lambda x, c: _xor(F.filter(s, lambda k: _cell(k, part, cells) == c), x))
                       for part, own in enumerate(parts(state["table"]))]).alias("table"),
            F.concat(state["found"], s).alias("found"))))

    start = F.struct(difference.alias("table"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step,
                       lambda s: F.when(F.forall(s["table"], lambda x: x == 0), s["found"]))


def sections(a: Column, b: Column) -> Column:
    """Two sets of digests dealt by their hash into small sections: an array of structs ``a``, ``b``."""
    halvings = F.greatest(F.lit(0), F.rint(F.log2((F.size(a) + F.size(b)) / SECTION_DIGESTS)).cast("int"))

    def halves(groups: Column, bit: Column) -> Column:
        def half(own: Column, value: int) -> Column:
            return F.filter(own, lambda k: F.call_function("shiftright", k, bit).bitwiseAND(F.lit(1)) == value)

        return F.flatten(F.transform(groups, lambda g: F.array(*[
            F.struct(half(g["a"], value).alias("a"), half(g["b"], value).alias("b")) for value in (0, 1)])))

    bits = F.array(*[F.lit(bit) for bit in range(24, 64)])
    return F.aggregate(F.slice(bits, F.lit(1), halvings), F.array(F.struct(a.alias("a"), b.alias("b"))), halves)


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests that are in one of the sets ``a`` and ``b`` only.

    The fingerprints are tried first. Where they hold too little, each section
    of the digests is tried with larger and larger tables. A section that even
    the largest can't tell apart is compared digest by digest.
    """
    def larger(own: Column) -> Column:
        return F.coalesce(*[recovered(subtract(sketch(own["a"], n), sketch(own["b"], n)), n) for n in LARGER_CELLS],
                          F.concat(F.array_except(own["a"], own["b"]), F.array_except(own["b"], own["a"])))

    return F.coalesce(recovered(subtract(sketch_a, sketch_b)), F.flatten(F.transform(sections(a, b), larger)))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Share of the paragraphs of both texts that they have in common, from 0 to 1; two empty texts are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(_bind(F.size(differing(a, b, sketch_a, sketch_b)),
                                                  lambda apart: (both - apart) / (both + apart)))


def as_text(table: Column) -> Column:
    """A table as hexadecimal digits, 16 for each cell."""
    return F.lower(F.array_join(F.transform(table, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_fingerprint(df: DataFrame, text_col: str = "text", digests_into: str = "digests", sketch_into: str = "sketch") -> DataFrame:
    """Add a text's digests and its table. Null counts as an empty text, which has no digests and an empty table."""
    return (df.withColumn(digests_into, digests(F.coalesce(F.col(text_col), F.lit(""))))
            .withColumn(sketch_into, sketch(F.col(digests_into))))


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Columns ``row`` (the row of ``df``), ``removed`` and ``added`` (paragraph digests), ``likeness``.

    Order and repetitions of paragraphs don't count. Null texts count as
    empty. Digests recovered from the tables are told apart by which text
    holds them.
    """
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[old_col].alias("_old"), df[new_col].alias("_new"))
    both = with_fingerprint(with_fingerprint(rows, "_old", "_a", "_sa"), "_new", "_b", "_sb")
    apart = both.withColumn("_apart", differing(F.col("_a"), F.col("_b"), F.col("_sa"), F.col("_sb")))
    total, n = F.size("_a") + F.size("_b"), F.size("_apart")
    return apart.select("row", F.array_intersect("_apart", "_a").alias("removed"), F.array_intersect("_apart", "_b").alias("added"),
                        F.when(total == 0, 1.0).otherwise((total - n) / (total + n)).alias("likeness"))


def fingerprints(df: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike the texts are by them.

    ``df`` has ``doc_id``, ``text``, ``edited`` (another version of the text)
    and ``next_digests`` (``digests`` of another document). Each row gives one
    row; null texts count as empty.
    """
    texts = df.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited")], "next_digests")
    rows = texts.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), F.col("next_digests").alias("next"))
    for name in ("own", "changed", "next"):
        rows = rows.withColumn(f"{name}_sketch", sketch(F.col(name)))

    def near(other: str) -> Column:
        return likeness(F.col("own"), F.col(other), F.col("own_sketch"), F.col(f"{other}_sketch"))

    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own_sketch")).alias("fingerprint"),
                       as_text(F.col("changed_sketch")).alias("edited_fingerprint"),
                       near("changed").alias("near_edited"), near("next").alias("near_next"))
