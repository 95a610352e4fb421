"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

1. Compute a MinHash signature over each distinct line's character shingles and split it into LSH bands.
   Lines that match on a band share a bucket.
2. Compare each line in a bucket with the bucket's most frequent line, its pivot, by exact Jaccard
   similarity. A group of near-duplicates therefore costs one comparison per member rather than per pair.
3. Merge the resulting links with union-find. Only lines still outside their pivot's component are then
   compared with that pivot's other lines, so every similar pair that shares a bucket ends up in one component.
4. Keep the first line of each connected component.

Lines and shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    let,
    select_keyed_texts,
    stored,
    join_document_results,
)
from smeltery.operators.components import ONE_TASK_BYTES, find_connected_components
from smeltery.operators.skew import (
    estimated_bytes,
    find_hot_keys,
    null_safe_isin,
    is_broadcastable,
    get_shuffle_partitions,
    skew_join,
)
from smeltery.session import session_conf

_WHITESPACE_CHARS = " \t\r"
_CHAR_BYTES = 4
_VALUE_BITS = 32
_TILE_LINES = 512
_SIGNATURE_BATCH_SIZE = 4
_COLLECT_BATCH_SIZE = 32
_BINARY_SEARCH_STEPS = 5
_SAMPLE_BYTES_PER_PARTITION = 32 << 10
_SAMPLE_ROWS_PER_PARTITION = 32
_END_OF_SHARED = 2**63 - 2
_END_OF_PIVOT = 2**63 - 1
_SHINGLE_PARTS = ["shared", "pivots", "own"]
_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate matching settings. The default bands give 99% recall at the threshold, and more above it."""

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    rows_per_band: int = 3


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the ``n_lines`` and ``n_removed`` counts, keeping all rows.

    Lines are split on line feeds and trimmed for comparison; a line shorter than one shingle only matches
    exactly. Each component keeps its first line in the document with the smallest id (null ids last).
    Blank lines are always kept and are not counted, so a text may end up blank.
    Null text stays null. Rows with the same id and text keep the same lines.
    """
    return join_document_results(
        docs, _find_retained_lines(docs, similarity), _rebuild_text
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but omit the counts and drop rows with no remaining lines."""
    retained_lines = _find_retained_lines(docs, similarity)
    return join_document_results(
        docs,
        retained_lines,
        lambda found: F.struct(_rebuild_text(found)["text"].alias("text")),
        "inner",
    )


def _find_retained_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``line_numbers`` to keep for each document that retains at least one line."""
    nodes = _stored(
        _with_shared_buckets(
            _distinct_lines(docs), _find_hot_buckets(docs, similarity), similarity
        )
    )
    candidates = _stored(_with_pivots(nodes.where(F.isnotnull("line"))))
    roots = _find_component_roots(_find_verified_links(candidates, similarity))
    by_component = candidates.join(roots, "node", "left").groupBy(
        F.coalesce("root", "node")
    )
    earliest = by_component.agg(
        F.min(corpus_sort_key("line_no")).alias("first")
    ).select("first.*")

    # Under XOR, each line is included once, candidates cancel out, and each component's earliest line is added back.
    all_positions, candidate_positions, earliest_positions = (
        df.select(*DOCUMENT_KEY, "line_no") for df in (nodes, candidates, earliest)
    )
    return _xor_line_numbers(
        all_positions.union(candidate_positions).union(earliest_positions)
    ).hint("shuffle_hash")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its hash (``node``), count (``copies``) and ``first`` position in the corpus."""
    numbered = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = numbered.withColumn("line", _trim_line(F.col("line"))).where(
        F.col("line") != ""
    )
    first_position = F.min(corpus_sort_key("line_no")).alias("first")
    occurrences = F.count("*").alias("copies")
    by_line = lines.withColumn("node", F.xxhash64("line")).groupBy("node")
    return by_line.agg(first_position, occurrences, F.first("line").alias("line"))


def _xor_line_numbers(positions: DataFrame) -> DataFrame:
    """Return the ``line_numbers`` that occur an odd number of times for each document.

    Each line number toggles one bit of a 64-bit mask. Collecting the masks is far cheaper than collecting the numbers.
    """
    bitmask = F.expr("bit_xor(shiftleft(1L, line_no & 63))").alias("bits")
    # A document's lines are spread across partitions, so partial aggregation before the shuffle would not help.
    by_word = positions.repartition(*DOCUMENT_KEY).groupBy(
        *DOCUMENT_KEY, F.shiftright("line_no", 6)
    )
    masks = by_word.agg(
        bitmask, F.min("line_no").alias("low"), F.max("line_no").alias("high")
    )
    line_numbers = F.filter(
        F.sequence("low", "high"),
        lambda line_no: F.bit_get("bits", line_no.bitwiseAND(63)) == 1,
    )
    decoded = masks.where(F.col("bits") != 0).select(
        *DOCUMENT_KEY, line_numbers.alias("numbers")
    )
    return decoded.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("numbers")).alias("line_numbers")
    )


def _stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without Parquet dictionaries, which would be built and then discarded for mostly unique hashes.

    Also allows a shuffled hash join when all partitions on one side are small, which avoids sorting the other side.
    """
    advisory_size = df.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    with session_conf(
        df.sparkSession,
        {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size},
    ):
        return stored(df, {"parquet.enable.dictionary": "false"})


def _with_codegen_barrier(
    df: DataFrame, columns: dict[str, Column], beside: str
) -> DataFrame:
    """Add columns outside whole-stage codegen, whose loop would grow so large that the JIT compiles it late or never.

    Passing the ``beside`` column through an identity lambda makes Spark compile each of the others separately.
    """
    return df.withColumns({beside: let(F.col(beside), lambda x: x), **columns})


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    """Trim spaces, tabs and carriage returns. ``btrim`` scans the whole line, so use it only if ``trim`` is not enough."""
    trimmed = F.trim(line)
    is_padded = F.greatest(
        *(
            edge_check(char)
            for edge_check in (trimmed.startswith, trimmed.endswith)
            for char in "\t\r"
        )
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE_CHARS))).otherwise(trimmed)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE_CHARS)) == ""


def _encode_fixed_width(line_col: str) -> Column:
    """Encode as four bytes per character, so shingles can be sliced by offset without scanning from the start."""
    return F.coalesce(F.encode(line_col, "UTF-32"), F.lit(b""))


def _last_shingle_start(chars: Column, similarity: LineSimilarity) -> Column:
    return F.greatest(
        F.lit(1), F.length(chars) - similarity.shingle_chars * _CHAR_BYTES + 1
    )


def _block_starts(last_start: Column, size: int) -> Column:
    return F.explode(F.sequence(F.lit(1), last_start, F.lit(size * _CHAR_BYTES)))


def _block(
    chars_col: str, last_start_col: str, size: int, similarity: LineSimilarity
) -> list[Column]:
    """Hash ``size`` consecutive shingles from the ``start`` column, repeating the last one past the end of the line.

    ``size`` is a power of two, so offsets can be added with bitwise OR, avoiding a costly overflow check.
    """
    starts = (
        F.least(F.col("start").bitwiseOR(i * _CHAR_BYTES), last_start_col)
        for i in range(size)
    )
    return [
        F.xxhash64(
            F.col(chars_col).substr(
                start, F.lit(similarity.shingle_chars * _CHAR_BYTES)
            )
        )
        for start in starts
    ]


def _buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each distinct ``line`` with its LSH ``buckets``, one per band.

    The signature uses one permutation hashing (Li, Owen and Zhang, 2012): each shingle hash is split into a bin and
    a value, and each bin keeps its minimum. Densification fills an empty bin from the first non-empty one in its own
    probe order (Shrivastava, 2017), so a short line's bands don't all depend on the same few shingles. Shingles
    stay within one task and are never shuffled. They are batched a few per row to share one aggregation lookup.
    """
    num_bins = similarity.bands * similarity.rows_per_band
    passthrough_cols = lines.drop("node", "line").columns
    shingle_cols = [f"shingle_{i}" for i in range(_SIGNATURE_BATCH_SIZE)]
    hashed = (
        lines.withColumn("chars", _encode_fixed_width("line"))
        .withColumn("last", _last_shingle_start(F.col("chars"), similarity))
        .withColumn("start", _block_starts(F.col("last"), _SIGNATURE_BATCH_SIZE))
        .withColumns(
            dict(
                zip(
                    shingle_cols,
                    _block("chars", "last", _SIGNATURE_BATCH_SIZE, similarity),
                )
            )
        )
        .withColumns(
            {name: _bin_and_value(F.col(name), num_bins) for name in shingle_cols}
        )
        .withColumn(
            "bins_hit",
            F.expr(
                " | ".join(
                    f"(1L << int({name} >> {_VALUE_BITS}))" for name in shingle_cols
                )
            ),
        )
    )
    bin_cols = [f"bin_{i}" for i in range(num_bins)]
    min_hashes = (
        _min_hash_in_bin(shingle_cols, i).alias(name) for i, name in enumerate(bin_cols)
    )
    passthrough_aggs = (
        F.expr(f"min({name}) FILTER (WHERE start = 1) AS {name}")
        for name in passthrough_cols
    )
    signatures = hashed.groupBy("node").agg(*min_hashes, *passthrough_aggs)
    densified = [
        F.coalesce(name, *Random(i).sample(bin_cols, num_bins))
        for i, name in enumerate(bin_cols)
    ]
    bands = {
        f"band_{band}": F.xxhash64(F.lit(band), *densified[band :: similarity.bands])
        for band in range(similarity.bands)
    }
    with_bands = _with_codegen_barrier(signatures, bands, beside="node")
    return with_bands.select(
        "node", *passthrough_cols, F.array(*bands).alias("buckets")
    )


def _bin_and_value(shingle: Column, num_bins: int) -> Column:
    """Scale the upper 32 bits of the hash down to a bin index, keeping the lower 32 bits as the value."""
    scaled = F.shiftrightunsigned(shingle, _VALUE_BITS) * num_bins
    return scaled.bitwiseAND(-1 << _VALUE_BITS).bitwiseOR(
        shingle.bitwiseAND(2**_VALUE_BITS - 1)
    )


def _min_hash_in_bin(shingle_cols: list[str], bin_index: int) -> Column:
    """Return a bin's minimum value, or null if it is empty. XOR with the bin index makes its shingles sort first."""
    xor_exprs = ", ".join(
        f"{name} ^ {bin_index << _VALUE_BITS}L" for name in shingle_cols
    )
    min_value = F.expr(
        f"min(least({xor_exprs})) FILTER (WHERE bins_hit & (1L << {bin_index}) != 0)"
    )
    return F.when(min_value < 2**_VALUE_BITS, min_value)


def _find_hot_buckets(docs: DataFrame, similarity: LineSimilarity) -> list[int]:
    """Estimate from a sample which buckets would skew a partition. This affects only performance, never the result."""
    if is_broadcastable(docs):
        return []
    target_bytes = _SAMPLE_BYTES_PER_PARTITION * get_shuffle_partitions(
        docs.sparkSession
    )
    # Spark overestimates the size of a DataFrame without statistics, so also target a minimum row count.
    min_fraction = (
        _SAMPLE_ROWS_PER_PARTITION
        * get_shuffle_partitions(docs.sparkSession)
        / max(1, docs.count())
    )
    sample = docs.sample(
        min(1.0, max(target_bytes / max(1, estimated_bytes(docs)), min_fraction)),
        seed=0,
    )
    bucketed = _buckets(_distinct_lines(sample).select("node", "line"), similarity)
    return find_hot_keys(
        _stored(bucketed.select(F.explode_outer("buckets").alias("bucket"))), "bucket"
    )


def _with_shared_buckets(
    lines: DataFrame, hot_buckets: list[int], similarity: LineSimilarity
) -> DataFrame:
    """Return all distinct lines with their first position and ``shared`` buckets; ``line`` is null if none is shared.

    Each shared ``bucket`` has a ``pivot`` and is ``crowded`` if it has more than two lines. Hot buckets are
    known to be crowded, so their lines are not shuffled to one partition and their pivot is left null.
    """
    # ``first`` is never null. The filter makes both join sides need the same columns, so they reuse one shuffle.
    bucketed = _buckets(
        lines.where(F.isnotnull("first")).select("node", "line", "copies"), similarity
    )
    exploded = bucketed.select(
        "node", "copies", F.explode_outer("buckets").alias("bucket")
    )
    is_hot = null_safe_isin("bucket", hot_buckets)
    bucket_window = Window.partitionBy("key" if hot_buckets else "bucket")
    keyed = exploded.withColumn(
        "key", F.when(is_hot, F.col("node")).otherwise(F.col("bucket"))
    )
    counted = keyed.withColumn("count", F.count("*").over(bucket_window)).where(
        is_hot | (F.col("count") > 1)
    )
    members = counted.withColumns(
        {
            "pivot": F.when(~is_hot, _most_frequent_line().over(bucket_window)["node"]),
            "crowded": is_hot | (F.col("count") > 2),
        }
    )
    shared_buckets = F.collect_list(F.struct("bucket", "pivot", "crowded")).alias(
        "shared"
    )
    buckets_by_line = (
        members.repartition("node")
        .groupBy("node")
        .agg(shared_buckets)
        .hint("shuffle_hash")
    )
    line = F.when(F.isnotnull("shared"), F.col("line")).alias("line")
    return (
        lines.join(buckets_by_line, "node", "left")
        .select("node", "copies", "first.*", line, "shared")
        .drop("no_id")
    )


def _most_frequent_line() -> Column:
    return F.max(F.struct("copies", "node"))


def _with_pivots(lines: DataFrame) -> DataFrame:
    """Replace each line's ``shared`` buckets with its ``pivots`` and ``crowded_pivots``, excluding the line itself."""
    hot_members = lines.select("node", "copies", F.inline_outer("shared")).where(
        F.isnull("pivot")
    )
    hot_pivots = (
        hot_members.groupBy("bucket").agg(_most_frequent_line()["node"]).collect()
    )
    hot_pivot_map = F.expr(
        f"map({', '.join(f'{bucket}L, {pivot}L' for bucket, pivot in hot_pivots)})"
    ).cast("map<long, long>")

    def resolve_pivots(buckets: Column) -> Column:
        pivots = F.transform(
            buckets,
            lambda x: F.coalesce(
                x["pivot"], F.try_element_at(hot_pivot_map, x["bucket"])
            ),
        )
        return F.array_except(pivots, F.array("node"))

    crowded_buckets = F.filter("shared", lambda x: x["crowded"])
    return lines.withColumns(
        {
            "pivots": resolve_pivots(F.col("shared")),
            "crowded_pivots": resolve_pivots(crowded_buckets),
        }
    ).drop("shared")


def _find_verified_links(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return links that transitively connect every pair of similar lines sharing a bucket."""
    exploded = lines.withColumn("pivot", F.explode("pivots"))
    pairs = exploded.select(
        "node",
        "pivot",
        F.array_contains("crowded_pivots", F.col("pivot")).alias("crowded"),
        "line",
    )
    comparisons = _stored(_compare_with_pivots(pairs, lines, similarity))
    matches_pivot = F.col("differing") <= _max_shingle_diff(
        F.col("size") + F.col("pivot_size"), similarity
    )
    roots = _find_component_roots(
        _stored(comparisons.where(matches_pivot).select("node", "pivot"))
    )
    return roots.union(
        _find_cross_component_links(pairs, comparisons, roots, similarity)
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Run ``find_connected_components`` on materialized links, coalescing small inputs to avoid a deduplication shuffle."""
    return find_connected_components(
        links.coalesce(1) if estimated_bytes(links) <= ONE_TASK_BYTES else links
    )


def _compare_with_pivots(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute the sizes of both shingle sets and of their symmetric difference for each (line, pivot) pair.

    If the bucket has more than two lines, the differing shingles are kept as ``difference``. A join is skipped
    when ``pairs`` already has a ``line`` column.
    """
    pivot_lines = lines.select(
        F.col("node").alias("pivot"), F.col("line").alias("pivot_line")
    )
    with_line = (
        pairs
        if "line" in pairs.columns
        else pairs.join(lines.select("node", "line"), "node")
    )
    line_pairs = skew_join(with_line, pivot_lines, "pivot", profile=pairs)
    # Deduplicate in a single pass; the sentinels mark the part in which each shingle first appeared.
    delimited = F.concat(
        "shared",
        F.array(F.lit(_END_OF_SHARED)),
        "pivots",
        F.array(F.lit(_END_OF_PIVOT)),
    )
    shingles = _compute_pair_shingles(line_pairs, similarity)
    with_union = _with_codegen_barrier(
        shingles, {"union": F.array_union(delimited, "own")}, beside="crowded"
    )
    sizes = {
        "shared_size": F.array_position("union", _END_OF_SHARED).cast("int") - 1,
        "pivot_size": F.array_position("union", _END_OF_PIVOT).cast("int") - 2,
    }
    pivot_remainder = F.slice(
        "union", F.col("shared_size") + 2, F.col("pivot_size") - F.col("shared_size")
    )
    differences = {
        "added": F.slice("union", F.col("pivot_size") + 3, F.size("union")),
        "lacking": F.array_except(pivot_remainder, "own"),
    }
    with_differences = _with_codegen_barrier(
        with_union.withColumns(sizes), differences, beside="crowded"
    )
    return with_differences.select(
        "node",
        "pivot",
        (F.col("pivot_size") + F.size("added") - F.size("lacking")).alias("size"),
        "pivot_size",
        (F.size("added") + F.size("lacking")).alias("differing"),
        F.when(F.col("crowded"), F.concat("added", "lacking")).alias("difference"),
    )


def _compute_pair_shingles(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the shingle hashes of ``line`` and ``pivot_line``, unordered and with duplicates.

    Shingles in the common prefix or suffix are hashed once, as ``shared``. The rest go to ``own`` and ``pivots``.
    Hashing uses blocks of plain expressions because Spark compiles those but would interpret a lambda.
    The pairs are repartitioned first, so collecting their blocks needs no shuffle.
    """
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "node", "pivot"
    )
    blocks = (
        _split_pairs_into_parts(repartitioned, similarity)
        .withColumn("last", _last_shingle_start(F.col("chars"), similarity))
        .withColumn("start", _block_starts(F.col("last"), _COLLECT_BATCH_SIZE))
        .withColumn(
            "block", F.array(*_block("chars", "last", _COLLECT_BATCH_SIZE, similarity))
        )
    )
    agg_exprs = (
        f"flatten(collect_list(block) FILTER (WHERE part = '{part}')) AS {part}"
        for part in _SHINGLE_PARTS
    )
    return blocks.groupBy("node", "pivot", "crowded").agg(*map(F.expr, agg_exprs))


def _split_pairs_into_parts(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Split each pair into up to four (``part``, ``chars``) rows, overlapping so no shingle is lost at a boundary."""
    line_chars, pivot_chars, prefix_len, suffix_len = map(
        F.col, ("own", "pivots", "head", "tail")
    )
    overlap = (similarity.shingle_chars - 1) * _CHAR_BYTES

    def build_segment(
        part: str, chars: Column, offset: Column, length: Column
    ) -> Column:
        return F.struct(
            F.lit(part).alias("part"), chars.substr(offset + 1, length).alias("chars")
        )

    segments = F.array(
        build_segment("shared", line_chars, F.lit(0), prefix_len + overlap),
        build_segment(
            "shared",
            line_chars,
            F.length(line_chars) - suffix_len - overlap,
            suffix_len + overlap,
        ),
        build_segment(
            "own",
            line_chars,
            prefix_len,
            F.length(line_chars) - prefix_len - suffix_len,
        ),
        build_segment(
            "pivots",
            pivot_chars,
            prefix_len,
            F.length(pivot_chars) - prefix_len - suffix_len,
        ),
    )
    encoded = pairs.withColumns(
        {
            "own": _encode_fixed_width("line"),
            "pivots": _encode_fixed_width("pivot_line"),
        }
    )
    with_affixes = _with_common_affix_lengths(encoded, overlap)
    with_segments = _with_codegen_barrier(
        with_affixes,
        {"pieces": segments, "uncut": prefix_len + suffix_len == 0},
        beside="crowded",
    )
    is_whole_line = F.col("uncut") & (F.col("part") != "shared")
    exploded = with_segments.select(
        "node", "pivot", "crowded", "uncut", F.inline_outer("pieces")
    )
    return exploded.where(is_whole_line | (F.length("chars") > overlap))


def _with_common_affix_lengths(pairs: DataFrame, overlap: int) -> DataFrame:
    """Add ``head`` and ``tail``, the common prefix and suffix lengths of ``own`` and ``pivots`` in bytes.

    A nonzero length means the lines match for that many bytes plus ``overlap``. A few binary search steps find
    most of each affix; anything they miss is hashed for both lines.
    """
    line_chars = F.col("own")
    pivot_chars = F.col("pivots")
    max_affix_bytes = F.greatest(
        F.lit(0), F.least(F.length(line_chars), F.length(pivot_chars)) - overlap
    )

    def extend_affix(affix: str, step: Column) -> Column:
        length = F.col(affix) + step + overlap
        start = F.lit(1) if affix == "head" else -length
        return F.col(affix) + F.when(
            line_chars.substr(start, length) == pivot_chars.substr(start, length), step
        ).otherwise(0)

    pairs = pairs.withColumns(
        {
            "head": F.lit(0),
            "tail": F.lit(0),
            "spare_chars": (max_affix_bytes / _CHAR_BYTES).cast("int"),
        }
    )
    for shift in range(1, _BINARY_SEARCH_STEPS + 1):
        step = F.shiftright("spare_chars", shift) * _CHAR_BYTES
        pairs = pairs.withColumns(
            {affix: extend_affix(affix, step) for affix in ("head", "tail")}
        )
    return pairs


def _find_cross_component_links(
    pairs: DataFrame,
    comparisons: DataFrame,
    roots: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Link lines outside their pivot's component to similar lines in other components that share that pivot.

    The symmetric difference of two sets equals that of their differences from the pivot, so no text is reread.
    """
    pivot_roots = roots.toDF("pivot", "pivot_root")
    crowded_pairs = pairs.where("crowded").select("node", "pivot")
    with_roots = skew_join(
        crowded_pairs.join(roots, "node", "left"),
        pivot_roots,
        "pivot",
        "left",
        profile=pairs,
    )
    root = F.coalesce("root", "node")
    is_unmatched = (root != F.coalesce("pivot_root", "pivot")).alias("apart")
    memberships = _stored(
        with_roots.select("node", "pivot", root.alias("root"), is_unmatched)
    )

    # Tile each pivot's comparisons: rows hold the lines outside its component, and columns hold all its lines.
    grid_sizes = memberships.groupBy("pivot").agg(
        F.ceil(F.count_if("apart") / _TILE_LINES).alias("rows"),
        F.ceil(F.count("*") / _TILE_LINES).alias("columns"),
    )
    with_grid_sizes = skew_join(
        memberships,
        _stored(grid_sizes.where(F.col("rows") > 0)),
        "pivot",
        profile=pairs,
    )
    lines = _stored(
        _with_parity_sketches(
            with_grid_sizes.join(
                comparisons.where(F.isnotnull("difference")), ["node", "pivot"]
            )
        )
    )

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, prefix: str = ""
    ) -> DataFrame:
        payload_cols = (
            F.col(name).alias(prefix + name)
            for name in ("root", "apart", "size", "difference", *_PARITY_COLUMNS)
        )
        tile_index = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        return df.select(
            "pivot",
            F.pmod("node", hash_axis).alias(hash_axis),
            tile_index.alias(replicate_axis),
            *payload_cols,
        )

    other_lines = replicate_to_tiles(lines, "columns", "rows", "other_")
    tile_keys = ["pivot", "rows", "columns"]
    candidate_pairs = replicate_to_tiles(lines.where("apart"), "rows", "columns").join(
        other_lines, tile_keys
    )
    needs_comparison = ~F.col("other_apart") | (F.col("root") < F.col("other_root"))
    total_size = F.col("size") + F.col("other_size")
    diff_size = F.size("difference")
    other_diff_size = F.size("other_difference")
    size_bound = F.greatest(
        F.abs(diff_size - other_diff_size), F.abs(F.col("size") - F.col("other_size"))
    )
    parity_bound = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _PARITY_COLUMNS
    )
    num_differing = (
        diff_size
        + other_diff_size
        - 2 * F.size(F.array_intersect("difference", "other_difference"))
    )
    # Two cheap lower bounds prune most pairs before the intersection is computed.
    could_be_similar = F.greatest(
        size_bound, parity_bound
    ) <= _rounded_max_shingle_diff(total_size, similarity)
    is_similar = num_differing <= _max_shingle_diff(total_size, similarity)
    links = candidate_pairs.where(
        needs_comparison & could_be_similar & is_similar
    ).select(*tile_keys, "root", "other_root")
    # Materializing the few links frees the differences' shuffle files. Deduplicating within a tile needs no shuffle.
    return _stored(links.distinct().drop(*tile_keys))


def _with_parity_sketches(comparisons: DataFrame) -> DataFrame:
    """Add a fixed-width parity sketch of ``difference`` in ``_PARITY_COLUMNS``, where each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between sketches is a lower bound on the differing shingles.
    """
    shingle_bits = comparisons.select(
        "node", "pivot", F.explode_outer("difference").alias("shingle")
    ).withColumns(
        {
            "word": F.pmod(F.shiftright("shingle", 6), len(_PARITY_COLUMNS)),
            "bit": F.expr("shiftleft(1L, int(shingle & 63))"),
        }
    )
    parity_aggs = (
        F.expr(f"bit_xor(bit) FILTER (WHERE word = {word}) AS {name}")
        for word, name in enumerate(_PARITY_COLUMNS)
    )
    sketches = (
        shingle_bits.groupBy("node", "pivot")
        .agg(*parity_aggs)
        .fillna(0, _PARITY_COLUMNS)
    )
    return comparisons.join(sketches.hint("shuffle_hash"), ["node", "pivot"])


def _rounded_max_shingle_diff(total_size: Column, similarity: LineSimilarity) -> Column:
    """Approximate ``_max_shingle_diff`` by rounding to the nearest integer, which may overestimate it by one."""
    return F.floor(
        total_size * ((1 - similarity.threshold) / (1 + similarity.threshold)) + 0.5
    )


def _max_shingle_diff(total_size: Column, similarity: LineSimilarity) -> Column:
    """Return the largest symmetric difference that meets the threshold for two sets whose sizes sum to ``total_size``."""
    rounded_diff = _rounded_max_shingle_diff(total_size, similarity)
    jaccard = (total_size - rounded_diff) / (total_size + rounded_diff)
    return F.when(jaccard >= similarity.threshold, rounded_diff).otherwise(
        rounded_diff - 1
    )


def _rebuild_text(found: Column) -> Column:
    retained_numbers = F.coalesce(found["line_numbers"], F.array())

    def find_blank_line_numbers(lines: Column) -> Column:
        return F.array_compact(
            F.transform(lines, lambda line, line_no: F.when(_is_blank(line), line_no))
        )

    def build_result(lines: Column, blank_numbers: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_numbers, blank_numbers)),
            lambda line_no: lines[line_no],
        )
        n_lines = F.zeroifnull(F.array_size(lines) - F.array_size(blank_numbers)).cast(
            "long"
        )
        return F.struct(
            F.array_join(output_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_numbers)).alias("n_removed"),
        )

    return let(
        _split_lines(),
        lambda lines: let(
            find_blank_line_numbers(lines),
            lambda blank_numbers: build_result(lines, blank_numbers),
        ),
    )
