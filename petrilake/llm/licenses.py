"""Licence scanning as an exact set-containment join of text blocks with notice templates.

Tokens are word bigrams, so a token set preserves some word order. Blocks are sliding windows twice
as long as the longest notice and overlap by half, so every notice fits entirely within one block.
A block matches a notice if it contains at least ``percent`` of the notice's tokens.

Tokens are ordered by corpus frequency, rarest first. Blocks and notices are joined only on prefix
tokens, and length and positional filters are applied before the exact intersection (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). The filters produce no false
negatives. Texts are read once and never shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from itertools import accumulate, pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from petrilake.llm.license_notices import NOTICES, PHRASES
from petrilake.llm.texts import sanitise_text
from petrilake.operators.grids import computed_once, to_struct_array
from petrilake.sources.workspace import checkpoint

# Word patterns for lower-cased text, in Python and Spark regex syntax.
_WORD = r"[a-z0-9\x80-\U0010FFFF]+"
_SPARK_WORD = r"[a-z0-9\P{ASCII}]+"


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _tokenize_notice(notice: str) -> set[str]:
    tokens = {" ".join(bigram) for bigram in pairwise(_words(notice))}
    if not tokens:
        raise ValueError(f"the notice {notice!r} needs at least two words")
    return tokens


def _find_phrase_matches(phrases: Collection[str]) -> Column:
    """Return the ``start`` and ``words`` of each phrase occurrence in a row's ``words``."""
    words = col("words")
    first_words = sorted({phrase.split(" ")[0] for phrase in phrases})
    sizes = sorted({phrase.count(" ") + 1 for phrase in phrases})
    starts = array_compact(
        transform(words, lambda word, i: when(word.isin(first_words), i))
    )

    def find_matches_at(start: Column) -> Column:
        # Fetch words individually, because every call to ``slice`` copies the whole array.
        next_words = (get(words, start + offset) for offset in range(max(sizes)))
        ngrams = list(
            accumulate(next_words, lambda acc, word: concat(acc, lit(" "), word))
        )
        candidates = to_struct_array(
            {"start": start, "words": ngrams[size - 1]} for size in sizes
        )
        return F.filter(
            candidates, lambda candidate: candidate["words"].isin(sorted(phrases))
        )

    return flatten(transform(starts, find_matches_at))


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


class LicenseScan:
    """Scan a DataFrame of ``doc_id`` and ``text`` for licence phrases and notices.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    ``phrases`` and ``notices`` map text to labels; their size bounds the size of every broadcast.

    Null text is treated as empty and has no matches, and long texts are not truncated. The
    threshold is inclusive. Duplicate rows and rows with null ids are scanned independently, other
    columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        notices: Mapping[str, str] = NOTICES,
        phrases: Mapping[str, str] = PHRASES,
        percent: int = 80,
    ) -> None:
        if not (notices and phrases and 0 < percent <= 100):
            raise ValueError(
                "a scan needs notices, phrases, and a percent between 1 and 100"
            )
        self._percent = percent
        self._notices = [
            (label, _tokenize_notice(notice)) for notice, label in notices.items()
        ]
        self._phrases = {
            " ".join(_words(phrase)): label for phrase, label in phrases.items()
        }
        self._stride = max(len(_words(notice)) for notice in notices)
        search_phrases = set(self._phrases).union(
            *(tokens for _, tokens in self._notices)
        )
        lowercase_text = translate(sanitise_text(), ascii_uppercase, ascii_lowercase)
        words = regexp_extract_all(lowercase_text, lit(_SPARK_WORD), 0)
        self._rows = checkpoint(
            computed_once(docs.select("doc_id", "text"), {"words": words}).select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                _find_phrase_matches(search_phrases).alias("places"),
            )
        )

    def _needed(self, tokens: Collection[str]) -> int:
        return -(-self._percent * len(tokens) // 100)

    def _notice_tokens(self) -> DataFrame:
        notices = to_struct_array(
            dict(
                notice=index,
                label=label,
                needed=self._needed(tokens),
                tokens="|".join(tokens),
            )
            for index, (label, tokens) in enumerate(self._notices)
        )
        notices_df = self._rows.sparkSession.range(1, numPartitions=1).select(
            inline(notices)
        )
        return notices_df.withColumn("words", explode(split("tokens", r"\|"))).drop(
            "tokens"
        )

    def _token_ranks(self, occurrences: DataFrame) -> DataFrame:
        """Rank notice tokens by corpus frequency. Other tokens cannot contribute to an overlap."""
        counts = occurrences.groupBy("words").count()
        tokens = (
            self._notice_tokens()
            .select("words")
            .distinct()
            .join(counts, "words", "left")
        )
        rank = row_number().over(Window.orderBy("count", "words"))
        return broadcast(checkpoint(tokens.select("words", rank.alias("token"))))

    def _blocks(self, occurrences: DataFrame, ranks: DataFrame) -> DataFrame:
        """Return the sorted token ranks of each block that contains a notice token."""
        block_start = floor(col("start") / self._stride) * self._stride
        return (
            occurrences.join(ranks, "words")
            .withColumn(
                "block_start", explode(array(block_start - self._stride, block_start))
            )
            .filter("block_start >= 0")
            .groupBy("row", "doc_id", "block_start")
            .agg(sort_array(collect_set("token")).alias("block"))
        )

    def _matches(self) -> DataFrame:
        occurrences = self._rows.select("row", "doc_id", inline("places"))
        ranks = self._token_ranks(occurrences)
        notices = (
            self._notice_tokens()
            .join(ranks, "words")
            .groupBy("notice", "label", "needed")
            .agg(sort_array(collect_list("token")).alias("wording"))
        )

        def explode_prefixes(
            df: DataFrame, tokens_col: str, min_overlap: Column
        ) -> DataFrame:
            prefix = F.slice(
                tokens_col, 1, greatest(F.size(tokens_col) - min_overlap + 1, lit(0))
            )
            return df.select("*", posexplode(prefix).alias(f"{tokens_col}_at", "token"))

        global_min_overlap = min(self._needed(tokens) for _, tokens in self._notices)
        probes = explode_prefixes(
            self._blocks(occurrences, ranks), "block", lit(global_min_overlap)
        )
        index = broadcast(explode_prefixes(notices, "wording", col("needed")))
        return (
            probes.join(index, "token")
            .filter("size(block) >= needed")
            .filter(
                "least(size(block) - block_at, size(wording) - wording_at) >= needed"
            )
            .withColumn("common", array_intersect("block", "wording"))
            # A pair can join on several tokens, so deduplicate by keeping only the rarest.
            .filter("size(common) >= needed AND token = array_min(common)")
            .withColumn("containment", F.size("common") / F.size("wording"))
            .select("row", "doc_id", "block_start", "notice", "label", "containment")
        )

    def matches(self) -> DataFrame:
        """Return every block-notice pair that meets the threshold.

        The columns are ``doc_id``, ``block_start`` (zero-based word offset), ``notice`` (index in
        ``notices``), ``label`` and ``containment`` (fraction of the notice's tokens in the block).
        """
        return self._matches().drop("row")

    def summary(self) -> DataFrame:
        """Return one summary row per document.

        ``n_base`` counts exact phrase matches, ``first_word`` and ``last_word`` are their minimum
        and maximum start offsets, and ``base_labels`` lists their labels. ``labels`` also includes
        the labels of matched notices, and ``score`` is their highest containment, or 0 if none.
        """
        notice_matches = self._matches().groupBy("row")
        notice_matches = notice_matches.agg(
            collect_set("label").alias("found"), F.max("containment").alias("best")
        )
        phrase_matches = F.filter(
            "places", lambda match: match["words"].isin(list(self._phrases))
        )
        label_map = map_from_arrays(
            lit(list(self._phrases)), lit([*self._phrases.values()])
        )
        labels = transform(col("base.words"), lambda phrase: label_map[phrase])
        docs = self._rows.select(
            "row", "doc_id", "n_words", phrase_matches.alias("base")
        )
        return docs.join(notice_matches, "row", "left").select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            array_min("base.start").cast("long").alias("first_word"),
            array_max("base.start").cast("long").alias("last_word"),
            _concat_distinct_labels(labels).alias("base_labels"),
            _concat_distinct_labels(concat(labels, coalesce("found", array()))).alias(
                "labels"
            ),
            coalesce("best", lit(0.0)).alias("score"),
        )
