"""Group spelling variants of words by their permuterm rotations.

Two words are near if one inserted, deleted or replaced character separates
them.  A word ends with a terminator and is read as a ring.  All rotations of
words that differ in one character share everything but their last character
when they start right after it, and a word that lacks the character has this
shared part as a whole rotation.  So each rotation is filed twice, whole and
without its last character, and near words meet under one prefix.

A prefix is met by one word per character of the alphabet at most, so groups
stay small however many words there are.  Each word takes from a group only the
number of its neighbours there and the most frequent one, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.plans.workspace import persist_table, run_folder

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_BETWEEN = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters of a text that are split into words at a time, and words that a task counts before it passes them on.
_CHUNK, _HELD = 1 << 20, 1 << 18


def _runs(text: str) -> Iterator[list[str]]:
    """Lower-cased runs of letters of a text, in lists of bounded size."""
    at = 0
    while at < len(text):
        cut = _BETWEEN.search(text, at + _CHUNK)
        end = cut.start() if cut else len(text)
        yield _RUN.findall(text[at:end].encode().lower().decode())
        at = end


def count_words(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in ``docs`` (text): word, n.

    Words are runs of Latin letters (A-Z and U+00C0 to U+00FF) with A-Z
    lower-cased.  A null text has no words; columns other than text are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            some = {w: n for w, n in found.items() if len(w) >= min_letters}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(some.keys(), pa.string()), pa.array(some.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for runs in _runs(text.as_py() or ""):
                    found.update(runs)
                    if len(found) > _HELD:
                        yield sent()
        yield sent()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number, and the most frequent (ties: the smallest) with its count."""
    turns = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("i"))
    before, after = F.expr("concat('$', left(word, i))"), F.expr("substring(word, i + 1)")
    # A letter taken from a run of equal letters leaves the same word wherever it is taken;
    # only the run's first letter counts then.
    first = F.expr("i = 0 or substring(word, i + 1, 1) <> substring(word, i, 1)")
    whole = turns.select(F.concat(after, before).alias("prefix"), "n", "word", F.lit(True).alias("whole"), F.lit(False).alias("first"))
    cut = turns.where("i < length(word)").select(F.concat(F.expr("substring(word, i + 2)"), before), "n", "word", F.lit(False), first)
    filed = whole.union(cut)
    groups = filed.groupBy("prefix").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "whole", "first")))
                                         .alias("members")).where(F.size("members") > 1)
    near = F.expr("""filter(members, x -> x.word <> m.word and
        ((not x.whole and not m.whole) or (x.whole and m.first) or (m.whole and x.first)))""")
    found = groups.select("members", F.explode("members").alias("m")).select("m.word", near.alias("near")).where(F.size("near") > 0)
    return found.select("word", F.size("near").alias("count"), F.col("near")[0].alias("best")).groupBy("word").agg(
        F.sum("count").alias("n_near"), F.min(F.struct("best.rank", "best.word")).alias("best")) \
        .select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.rank")).alias("best_n"))


def spelling_variants(words: DataFrame, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of each word in ``words`` (word, n) that occurs at least ``min_count`` times.

    Columns: word, form (its most frequent near word, if that occurs at least
    ``ratio`` times as often; else null), root (where following the forms ends;
    the word itself without a form), n, n_near (near words) and form_n.  Words
    must be distinct and free of the character ``$``; ties go to the word that comes first in
    code-point order.  An empty table gives an empty result.
    """
    folder = run_folder(words.sparkSession, "spelling")
    words = persist_table(words.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select("word", "n"), f"{folder}/words")
    usual = F.col("best_n") >= ratio * F.col("n")
    forms = words.join(_neighbours(words), "word", "left").select(
        "word", F.when(usual, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"))
    forms = persist_table(forms, f"{folder}/forms")
    # Each pass doubles the steps taken; counts grow by ``ratio`` a step, so few passes are needed.
    roots, turn, moved = forms.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while moved:
        turn += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = persist_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                         F.col("next").isNotNull().alias("moved")), f"{folder}/{turn}")
        moved = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
