"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order.

Adjacent pages on a host share a template. Their lines are aligned by longest common subsequence, and shared lines are
removed as boilerplate. Diffing cannot detect boilerplate that varies between pages, so anything the markup identifies
as boilerplate is dropped first (see `html_lines`).
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.alignment import find_lcs_indices
from factloom.llm.arrays import map_texts
from factloom.llm.html_lines import Line, Page, read_page
from factloom.operators.frames import union_all
from factloom.operators.groups import join_aggregate, keep_first_per_group
from factloom.operators.numbering import with_row_index
from factloom.storage import frees_scratch, stage, stage_and_count

# Matches scheme, user info, host (group 1), port, and path with query (group 2).
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_WINDOW_PAGES = 256
_MAX_DECOMPRESSED_PAGES = 256
# An article with no headline and less than this fraction of the text is treated as a teaser, not the main content.
_MIN_ARTICLE_SHARE = 1 / 3


def extract_main_text(pages: DataFrame, n_neighbours: int = 4) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_shared_lines` (lines removed by diffing) for every row of `pages`.

    Each page is compared with the `n_neighbours` nearest pages on its host, ordered by path. A line is removed if any
    neighbour shares it. Inside a marked-up article, where two pages may quote the same sentence, it is removed only if
    `n_neighbours` pages share it. Pages are near-duplicate versions of one story if they have the same title and
    longest line and share at least two thirds of their lines with the first (canonical) version. Versions occupy a
    single position in the ordering, so they are never each other's neighbours. Text blocks are joined by a blank line.

    Null or empty `html` yields empty text. A page has no neighbours if its URL is null or it is alone on its host.
    Ties in path are broken by content hash. Duplicate rows are preserved. Empty input returns no rows.
    """
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host")
    fields = "page: long, story: long, hashes: array<long>, sizes: array<int>"
    signature = map_texts(_build_page_signatures, f"struct<{fields}>", "html").alias(
        "outline"
    )
    signatures = pages.filter(host != "").select(
        host, F.regexp_extract("url", _URL_PATTERN, 2).alias("path"), signature
    )
    neighbours = _find_neighbours(
        signatures.select(F.xxhash64("host").alias("host"), "path", "outline.*"),
        n_neighbours,
    )

    # Re-reading the pages is cheaper than persisting their text. The text is shuffled only once, in compressed form.
    parsed = map_texts(
        _parse_and_compress_pages, "struct<page: long, packed: binary>", "html"
    ).alias("parsed")
    df = pages.select("page_id", "url", F.xxhash64(host).alias("host"), parsed)
    df = join_aggregate(
        df.select("page_id", "url", "host", "parsed.*"), neighbours, ["host", "page"]
    )
    return df.withColumn("main", _remove_shared_lines_udf(n_neighbours)).select(
        "page_id", "url", "main.*"
    )


def remove_shared_lines(
    page: Page, neighbour_hashes: Sequence[Sequence[int]], quorum: int
) -> tuple[str, int]:
    """Remove lines that the page shares with its neighbours and return the main text and the shared line count."""
    hashes = _hash_lines(page)
    match_counts = Counter(
        index for other in neighbour_hashes for index in find_lcs_indices(hashes, other)
    )
    content_lines = [
        line
        for index, line in enumerate(page.lines)
        if match_counts[index] < (quorum if line.in_article else 1)
    ]

    body_texts = [
        line.text for line in content_lines if line.in_article or not line.is_link
    ]
    article_texts = [line.text for line in content_lines if line.in_article]
    use_article = page.article_has_headline or sum(
        map(len, article_texts)
    ) >= _MIN_ARTICLE_SHARE * sum(map(len, body_texts))
    return "\n\n".join(article_texts if use_article else body_texts), len(
        page.lines
    ) - len(content_lines)


def _with_canonical_version(outlines: DataFrame) -> DataFrame:
    """Deduplicate non-empty pages per host and add `first`, each page's canonical version (the first in path order).

    Pages with the same `story` key are compared with the first page of that group. Those that do not match are rekeyed
    by their longest line missing from that page, and this repeats until all are resolved. This avoids an all-pairs
    comparison.
    """
    pending = stage(keep_first_per_group(outlines, ["host", "page"], ["path"])).filter(
        F.size("hashes") > 0
    )
    n_lines = F.greatest(
        *(F.size(F.array_distinct(name)) for name in ("hashes", "first_hashes"))
    )
    is_near_duplicate = (
        3 * F.size(F.array_intersect("hashes", "first_hashes")) >= 2 * n_lines
    )
    hashes_by_length = F.sort_array(F.arrays_zip("sizes", "hashes"), asc=False)[
        "hashes"
    ]
    next_story_key = F.when(
        ~is_near_duplicate,
        F.xxhash64("story", F.get(F.array_except(hashes_by_length, "first_hashes"), 0)),
    )

    resolved_dfs = []
    while True:
        canonical = keep_first_per_group(pending, ["host", "story"], ["path", "page"])
        canonical = canonical.select(
            "host",
            "story",
            F.col("page").alias("first"),
            F.col("hashes").alias("first_hashes"),
        )
        compared = join_aggregate(pending, canonical, ["host", "story"]).withColumn(
            "story", next_story_key
        )
        compared, n_pending = stage_and_count(
            compared.drop("first_hashes"), F.col("story").isNotNull()
        )
        resolved_dfs.append(
            compared.filter(F.col("story").isNull()).drop("story", "sizes")
        )
        if not n_pending:
            return union_all(resolved_dfs)
        pending = compared.filter(F.col("story").isNotNull()).drop("first")


@frees_scratch
def _find_neighbours(outlines: DataFrame, reach: int) -> DataFrame:
    """Return the line hashes of the `reach` nearest canonical pages for each `host` and `page`.

    A single host may account for much of the data, so a window partitioned by host alone would be skewed. Instead,
    canonical pages are globally sorted and ranked, and each window partition covers a fixed-size block of ranks plus a
    small overlap on either side.
    """
    sort_keys = ["host", "path", "page"]
    pages = _with_canonical_version(outlines)
    canonical = pages.filter(F.col("page") == F.col("first")).drop("first")
    sorted_pages = (
        canonical.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )
    ranked = with_row_index(
        stage(sorted_pages.withColumn("position", F.monotonically_increasing_id())),
        "position",
        "rank",
    )

    primary_block, *overlap_blocks = (
        F.floor((F.col("rank") + offset) / max(_WINDOW_PAGES, reach))
        for offset in (0, -reach, reach)
    )
    block_window = Window.partitionBy("host", "block").orderBy("rank")
    neighbour_hashes = F.array(
        *(
            F.lead("hashes", sign * offset).over(block_window)
            for offset in range(1, reach + 1)
            for sign in (-1, 1)
        )
    )
    exploded = ranked.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary_block, *overlap_blocks)))
    )
    with_neighbours = exploded.withColumn("neighbours", neighbour_hashes).filter(
        F.col("block") == primary_block
    )
    canonical_neighbours = stage(
        with_neighbours.select(
            "host",
            "page",
            F.slice(F.array_compact("neighbours"), 1, reach).alias("neighbours"),
        )
    )
    near_duplicates = stage(
        pages.filter(F.col("page") != F.col("first")).select("host", "page", "first")
    )
    return canonical_neighbours.unionByName(
        near_duplicates.join(
            canonical_neighbours.withColumnRenamed("page", "first"), ["host", "first"]
        ).drop("first")
    )


def _remove_shared_lines_udf(quorum: int) -> Column:
    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for compressed, neighbours in batches:
            for start in range(0, len(compressed), _MAX_DECOMPRESSED_PAGES):
                rows = zip(
                    *(
                        column.slice(start, _MAX_DECOMPRESSED_PAGES).to_pylist()
                        for column in (compressed, neighbours)
                    )
                )
                results = [
                    remove_shared_lines(_deserialize_page(page), hashes or [], quorum)
                    for page, hashes in rows
                ]
                yield pa.array(
                    results,
                    pa.struct({"text": pa.string(), "n_shared_lines": pa.int64()}),
                )

    return F.arrow_udf(process_batches, "struct<text: string, n_shared_lines: long>")(
        "packed", "neighbours"
    )


def _build_page_signatures(sources: pa.Array) -> pa.Array:
    signatures = [
        (
            _hash_page_content(page),
            _compute_story_key(page),
            _hash_lines(page),
            [len(line.text) for line in page.lines],
        )
        for page in map(read_page, sources.to_pylist())
    ]
    fields = {
        "page": pa.int64(),
        "story": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
    }
    return pa.array(signatures, pa.struct(fields))


def _parse_and_compress_pages(sources: pa.Array) -> pa.Array:
    rows = [
        (_hash_page_content(page), _serialize_page(page))
        for page in map(read_page, sources.to_pylist())
    ]
    return pa.array(rows, pa.struct({"page": pa.int64(), "packed": pa.binary()}))


def _serialize_page(page: Page) -> bytes:
    return zlib.compress(json.dumps(page, ensure_ascii=False).encode(), level=1)


def _deserialize_page(compressed: bytes) -> Page:
    title, lines, article_has_headline = json.loads(zlib.decompress(compressed))
    return Page(title, [Line(*line) for line in lines], article_has_headline)


def _hash_page_content(page: Page) -> int:
    return _hash_text("\n".join([page.title, *(line.text for line in page.lines)]))


def _compute_story_key(page: Page) -> int:
    return _hash_text(
        page.title + "\n" + max((line.text for line in page.lines), key=len, default="")
    )


def _hash_lines(page: Page) -> list[int]:
    return [_hash_text(line.text) for line in page.lines]


def _hash_text(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1
