"""Group spelling variants: words one letter apart, and the frequent form each stands for.

Words are indexed as in a permuterm index, with a terminator after the last letter and then
rotated to start at every place.  Leaving the letter before the start out of a rotation gives
the same text for all words that differ in that letter alone, and it equals a whole rotation of
the word that lacks the letter.  So near words meet under one key, for replaced as well as for
inserted and deleted letters, and a key has at most one word for each letter of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import keep

#: Letters that words are made of: basic Latin and the accented letters of Latin-1.
WORD_PATTERN = "([A-Za-zÀ-ÿ]+)"
TERMINATOR = "$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_typing_slips(word: Column, place: Column, one_in: int) -> Column:
    """``word`` without one letter in every ``one_in``-th case, picked by a checksum of ``place`` and word.

    A null place changes nothing.
    """
    mark = F.crc32(F.concat(place.cast("string"), F.lit(":"), word))
    at = (mark % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(mark % one_in == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, slips_one_in: int, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n``: how often each word stands in the texts; A-Z are lower-cased, null texts have none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(1))).alias("word"))
    found = found.select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))
    words = found.select(with_typing_slips(F.col("word"), F.col("doc_id"), slips_one_in).alias("word"))
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word (``whole``), and those without the letter before their start.

    A deleted letter is the same whichever of a run of equal letters it is; ``shortens`` marks
    the first of each run, so that a pair of words meets once.
    """
    rest = lambda start: F.concat(F.substring("word", start, F.length("word")), F.lit(TERMINATOR))
    before = lambda length: F.substring("word", F.lit(1), length)
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    whole = whole.select(F.concat(rest(F.col("i") + 1), before(F.col("i"))).alias("key"), "word", "n", F.lit(True).alias("whole"), F.lit(True).alias("shortens"))
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("i"))
    letter = lambda at: F.substring("word", at, F.lit(1))
    first = (F.col("i") == 0) | (letter(F.col("i")) != letter(F.col("i") + 1))
    cut = cut.select(F.concat(rest(F.col("i") + 2), before(F.col("i"))).alias("key"), "word", "n", F.lit(False).alias("whole"), first.alias("shortens"))
    return whole.union(cut)


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word (``best``: its negative count, then itself) of each word that has any."""
    member = F.struct((-F.col("n")).alias("order"), "word", "whole", "shortens")
    groups = _rotations(words).groupBy("key").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def summary(own: Column) -> Column:
        def near(other: Column) -> Column:
            return (other["word"] != own["word"]) & ((other["whole"] == own["whole"]) | (other["shortens"] & own["shortens"]))

        others = F.filter("members", near)
        best = F.array_min(F.transform(others, lambda o: F.struct(o["order"].alias("order"), o["word"].alias("word"))))
        return F.struct(own["word"].alias("word"), F.size(others).alias("n_near"), best.alias("best"))

    each = groups.select(F.explode(F.transform("members", summary)).alias("m")).select("m.*").where("n_near > 0")
    return each.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at each word.

    Each round doubles the distance followed.  Counts at least double from form to form, so a
    chain has no circle and is shorter than a count has bits.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, slips_one_in: int = 97, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of ``docs`` (``doc_id``, ``text``) with the form that it is a variant of.

    Two words are near if they differ by one inserted, deleted or replaced letter.  A word's
    ``form`` is its most frequent near word, ties going to the first in code-point order, if it is
    at least ``ratio`` (2 or more) times as frequent; ``root`` is where the forms lead in the end.
    Words without a form have themselves as root.  The texts are read as if in every
    ``slips_one_in``-th case a letter had been missed in typing, which makes variants to be found.

    Null and empty texts have no words; empty tables give an empty result.
    """
    words = keep(count_words(docs, slips_one_in, min_letters, min_count), "words")
    near = near_words(words).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))
    all_words = words.join(near, "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = keep(
        all_words.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "variants",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
