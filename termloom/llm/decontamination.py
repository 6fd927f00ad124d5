"""Benchmark decontamination with spaced seeds, using only built-in DataFrame functions.

A *mask* such as ``##-###`` selects words at fixed offsets and skips the rest. The hash of the
selected words is a *seed*. A copy with word substitutions still shares a seed with the original
wherever the substitutions fall in a mask's gaps. Candidates are found by joining on seeds, then
verified by comparing the context around each hit word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import map_values
from termloom.functions.text import tokenize
from termloom.llm.staging import checkpoint, checkpoint_and_count
from termloom.operators.joins import join, semi_join

# The join key includes the text hash to distinguish rows with null or duplicate ids.
_TEXT_KEY = ["text_id", "text_hash"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for matching documents against benchmark items.

    An overlap is ``window`` consecutive words of an item with at most ``max_swaps`` substitutions.
    Shorter items are matched in full, with proportionally fewer substitutions. Items shorter than
    ``min_item_words`` are ignored as too common. The masks are validated to ensure that they cannot
    miss an overlap.
    """

    window: int = 13
    max_swaps: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("###-##", "##-###", "##-#----##")

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError(
                "the window must hold every mask and have at most 32 words"
            )
        if not self._finds(self.window, self.max_swaps) or not self._finds(
            self.min_item_words, 0
        ):
            raise ValueError("these masks can miss an overlap")

    @property
    def picks(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    def words_needed(self, n_words: int) -> int:
        """Return the minimum number of matching words in a window for an item of ``n_words``."""
        length = min(n_words, self.window)
        swap_counts = range(self.max_swaps * length // self.window + 1)
        return length - max(
            n_swaps for n_swaps in swap_counts if self._finds(length, n_swaps)
        )

    def _finds(self, length: int, n_swaps: int) -> bool:
        """Check that ``n_swaps`` substitutions in ``length`` words always leave a seed intact."""
        seeds = [
            {start + offset for offset in offsets}
            for offsets in self.picks
            for start in range(length - offsets[-1])
        ]
        return all(
            any(seed.isdisjoint(swap_positions) for seed in seeds)
            for swap_positions in combinations(range(length), n_swaps)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_broadcast_seeds: int = 5_000_000,
) -> DataFrame:
    """Flag documents whose ``text`` overlaps a benchmark item (``item_id``, ``text``).

    Returns ``doc_id`` and ``contaminated`` for each row. Contaminated rows also have the smallest
    matching ``item_id`` and ``hit_word``, the zero-based position of the first verified seed. Words
    are alphanumeric runs, and matching ignores case and punctuation.

    Null and empty texts never match. Each row is evaluated on its own text regardless of its id,
    and duplicate items count once. Benchmark seeds are broadcast if their count is at most
    ``max_broadcast_seeds``; otherwise a shuffle join is used.
    """
    matches = _find_contaminated_texts(docs, benchmark, config, max_broadcast_seeds)
    return (
        docs.select("doc_id", *_text_key_columns(docs))
        .join(matches, _TEXT_KEY, "left")
        .selectExpr(
            "doc_id", "hit_word IS NOT NULL AS contaminated", "item_id", "hit_word"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_broadcast_seeds: int = 5_000_000,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    matches = _find_contaminated_texts(docs, benchmark, config, max_broadcast_seeds)
    join_conditions = [
        key == matches[name] for key, name in zip(_text_key_columns(docs), _TEXT_KEY)
    ]
    return docs.join(matches, join_conditions, "left_anti")


def _text_key_columns(docs: DataFrame) -> list[Column]:
    key_columns = [F.coalesce(docs["doc_id"], F.lit(-1)), F.xxhash64(docs["text"])]
    return [column.alias(name) for column, name in zip(key_columns, _TEXT_KEY)]


def _hash_tokens() -> Column:
    return F.transform(tokenize("text"), lambda word: F.xxhash64(word)).alias("tokens")


def _explode_seeds(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode ``tokens`` into one row per position and mask, adding ``position`` and ``seed``.

    A mask that extends past the end of the text hashes fewer words. Such seeds rarely match, and
    their hits go through the usual verification.
    """
    seeds = [
        F.xxhash64(
            *(F.get("tokens", F.col("position") + i) for i in offsets), F.lit(mask_idx)
        )
        for mask_idx, offsets in enumerate(config.picks)
    ]
    min_span = min(map(len, config.masks))
    positions = f"if(size(tokens) < {min_span}, array(), sequence(0, size(tokens) - {min_span}))"
    exploded = texts.withColumn("position", F.explode(F.expr(positions)))
    return exploded.withColumn("seed", F.explode(F.array(*seeds)))


def _context_tokens(window: int) -> Column:
    """Return the tokens of all windows containing ``position``, null-padded outside the text."""
    return F.array(
        *(F.get("tokens", F.col("position") + i) for i in range(1 - window, window))
    )


def _find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    max_broadcast_seeds: int,
) -> DataFrame:
    window = config.window
    benchmark_seeds, n_seeds = checkpoint_and_count(
        _build_benchmark_seeds(benchmark, config)
    )
    texts = docs.select(*_text_key_columns(docs), _hash_tokens())
    doc_seeds = _explode_seeds(texts, config)
    seed_keys = benchmark_seeds.select("seed")
    if n_seeds <= max_broadcast_seeds:
        hits = doc_seeds.join(F.broadcast(seed_keys), "seed", "left_semi")
    else:
        positions = semi_join(doc_seeds.drop("tokens"), seed_keys, "seed").groupBy(
            *_TEXT_KEY
        )
        positions = positions.agg(
            F.collect_set(F.struct("position", "seed")).alias("places")
        )
        hits = texts.join(positions, _TEXT_KEY).select(
            *_TEXT_KEY, "tokens", F.inline("places")
        )
    hits = hits.select(
        *_TEXT_KEY, "position", "seed", _context_tokens(window).alias("context")
    )

    match_bitmask = " + ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)"
        for i in range(2 * window - 1)
    )
    match_counts = [
        f"bit_count(agreements & {((1 << window) - 1) << i}L)" for i in range(window)
    ]
    return checkpoint(
        join(hits, benchmark_seeds, "seed")
        # The explode prevents the optimizer from inlining the sum into every window's predicate.
        .withColumn("agreements", F.explode(F.array(F.expr(match_bitmask))))
        .filter(f"greatest(0, {', '.join(match_counts)}) >= words_needed")
        .groupBy(*_TEXT_KEY)
        .agg(F.min("item_id").alias("item_id"), F.min("position").alias("hit_word"))
    )


def _build_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build seeds, deduplicated by context so phrases shared by items cause no join fan-out."""
    lengths = range(min(config.min_item_words, config.window), config.window + 1)
    min_matches = {length: config.words_needed(length) for length in lengths}
    items = benchmark.select("item_id", _hash_tokens()).filter(
        F.size("tokens") >= config.min_item_words
    )
    return (
        _explode_seeds(items, config)
        .groupBy(
            "seed",
            _context_tokens(config.window).alias("item_context"),
            map_values(f"least(size(tokens), {config.window})", min_matches).alias(
                "words_needed"
            ),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
