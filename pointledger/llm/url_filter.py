"""Filter URLs using a small set of host and path rules and an arbitrarily large block list.

URLs are prefiltered with a blocked Bloom filter (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), which uses two bytes per listed URL. Only candidate matches
are shuffled for the exact join. The module uses only built-in Spark functions.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.llm.frames import unnest_row, nest_row
from pointledger.llm.storage import store
from pointledger.operators.frames import with_columns_evaluated_once

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
_WORDS = [f"word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)


@dataclass(frozen=True)
class UrlRule:
    """Assign `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    urls_per_block: int = 32,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `host, path, rule, verdict, listed` to `pages`. Both inputs need a `url` column.

    The longest matching rule sets the verdict, with ties going to the blocking rule. If no rule
    matches, a page is blocked when its canonical URL is on the block list. The default of 32 URLs
    per block gives a false positive rate of about 0.1% before the exact join. A Bloom filter larger
    than `broadcast_bytes` is joined on block index instead of being broadcast.

    A URL that is null or has no `://` has an empty host and path, is never listed and is allowed.
    Duplicate pages are preserved, block list entries are deduplicated, and either input may be
    empty. Other columns pass through unless their names collide with an output column.
    """
    url = F.col("url").cast("string")
    listed = block_list.select(
        canonicalise_url(url).alias("canonical"), F.lit(True).alias("listed")
    )
    listed = store(listed.dropna().distinct())
    num_blocks = listed.count() // urls_per_block + 1
    bloom = store(build_bloom_filter(listed, num_blocks))
    if num_blocks * _BLOCK_BYTES <= broadcast_bytes:
        bloom = F.broadcast(bloom)

    parsed = with_columns_evaluated_once(
        nest_row(pages, url=url),
        host=extract_host(url),
        path=extract_path(url),
        canonical=canonicalise_url(url),
    )
    probed = probe_bloom_filter(parsed, bloom, num_blocks)
    candidates = probed.filter("possible").join(
        listed.hint("shuffle_hash"), "canonical", "left"
    )
    combined = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    block_list_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    output_columns = {
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], block_list_verdict),
        "listed": F.col("listed").isNotNull(),
    }
    return unnest_row(
        combined.withColumns(output_columns), "host", "path", *output_columns
    )


def extract_host(url: Column) -> Column:
    """Return the text between the first `://` and the next `/`, `?` or `#`, lower-casing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, `www.`, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.when(
        host != "", F.rtrim(F.concat(host, path, F.lit("?"), query), F.lit("?"))
    )


def build_bloom_filter(urls: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the `canonical` column, with one row per non-empty block."""
    words = (F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items())
    return urls.groupBy(_bloom_block_index(num_blocks).alias("block")).agg(*words)


def probe_bloom_filter(urls: DataFrame, bloom: DataFrame, num_blocks: int) -> DataFrame:
    """Add `possible`: true for every `canonical` in the filter and for rare false positives."""
    all_bits_set = reduce(
        operator.and_,
        (F.col(w).bitwiseAND(mask) != 0 for w, mask in _bloom_bit_masks().items()),
    )
    joined = urls.withColumn("block", _bloom_block_index(num_blocks)).join(
        bloom, "block", "left"
    )
    return joined.select(
        *urls.columns, F.coalesce(all_bits_set, F.lit(False)).alias("possible")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(num_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a URL's bit mask for each word of its block, from six-bit slices of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), "canonical")
    positions = (
        F.shiftrightunsigned(second_hash, 6 * n).bitwiseAND(63)
        for n in range(len(_WORDS))
    )
    one = F.lit(1).cast("bigint")
    return {
        w: F.call_function("shiftleft", one, p.cast("int"))
        for w, p in zip(_WORDS, positions)
    }


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted_rules:
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    return matched_rule
