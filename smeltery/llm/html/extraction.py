"""Train the block labeller on a sample of a crawl and apply it to all pages without a shuffle."""

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import iter_text_chunks
from smeltery.llm.corpus import repartition_if_small, text_or_empty
from smeltery.llm.html.blocks import parse_blocks
from smeltery.llm.html.examples import generate_synthetic_examples, weakly_label_page
from smeltery.llm.html.network import BlockLabeller


def fit_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 400,
    max_page_chars: int = 200_000,
    composed_pages: int = 1600,
    steps: int = 250,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on weakly labelled pages and on synthetic pages generated from their words.

    Samples at most ``max_pages`` distinct pages of up to ``max_page_chars`` by hash, which bounds the data
    collected to the driver. If the sample is empty, training uses only synthetic pages.
    """
    eligible_pages = pages.select("html", F.xxhash64("html").alias("draw")).where(
        F.length("html") <= max_page_chars
    )
    sample_hashes = [
        row.draw
        for row in eligible_pages.select("draw")
        .distinct()
        .orderBy("draw")
        .take(max_pages)
    ]
    sample = sorted(
        row.html
        for row in eligible_pages.where(F.col("draw").isin(sample_hashes))
        .distinct()
        .collect()
    )
    labelled = [weakly_label_page(html) for html in sample]
    texts = [block.text for blocks, _ in labelled for block in blocks]
    labeller = BlockLabeller(seed)
    labeller.fit(
        [page for page in labelled if 1 in page[1]]
        + generate_synthetic_examples(texts, composed_pages, seed),
        steps,
        seed,
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column containing the article blocks of ``html``, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space. Malformed
    markup is parsed on a best-effort basis. Null pages and pages without an article yield an empty string.
    """

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_extract_batch_texts(labeller, chunk), pa.string())
                for chunk in iter_text_chunks(htmls)
            ]
        )

    return repartition_if_small(pages).withColumn(
        "text", extract_text_udf(text_or_empty("html"))
    )


def _extract_batch_texts(labeller: BlockLabeller, htmls: pa.Array) -> list[str]:
    pages = [parse_blocks(html) for html in htmls.to_pylist()]
    keep_flags = iter(labeller.probabilities(pages) >= 0.5)
    return [
        "\n\n".join(
            block.text
            for block, keep in zip(page, islice(keep_flags, len(page)))
            if keep
        )
        for page in pages
    ]
