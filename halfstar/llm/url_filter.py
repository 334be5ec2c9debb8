"""Allow and block rules for URLs, applied by a sort-merge range join.

Reversing the labels of ``blog.example.net`` gives ``net.example.blog.``, so a host and all its
subdomains form one key interval, and any two host intervals are either nested or disjoint. Rules
and URLs are sorted together, and a single sweep tracks the rules of the enclosing hosts on a stack.

Keys are range-partitioned into equal numbers of URLs, splitting hot hosts where needed, and each
rule is replicated to the partitions it overlaps. The rule list is never broadcast, so it can be of
any size; a task holds only the rules of one host and its parent domains.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    substring,
    when,
    xxhash64,
)

from halfstar.llm.columns import lower_ascii
from halfstar.operators.frames import union_all
from halfstar.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action STRING, host STRING, path STRING"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# The sample size and sampled key length affect only partition boundaries, never a verdict.
_SAMPLES_PER_RANGE = 50
_BOUNDARY_LENGTH = 300


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    A rule (``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by the longer host and then in
    favour of blocking. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each input row produces one output row, including duplicates and rows with a null id. A null
    URL, or one without ``://``, has an empty host and path. A rule without a host is ignored, one
    without a path matches all paths, and any action other than ``allow`` blocks. Long URLs are not
    truncated for matching, empty input returns no rows, and other columns are not read.
    """
    urls_df = _add_url_keys(pages)
    boundaries = _range_boundaries(urls_df)

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bound in ("key", "end"):
                range_ids = [
                    key and bisect_right(boundaries, key)
                    for key in batch[bound].to_pylist()
                ]
                batch = batch.append_column(
                    f"{bound}_range", pa.array(range_ids, pa.int32())
                )
            yield batch

    events_df = union_all([urls_df, _add_rule_intervals(rules)])
    assigned_df = events_df.mapInArrow(
        assign_ranges, f"{events_df.schema.toDDL()}, key_range INT, end_range INT"
    )
    overlapping_ranges = sequence("key_range", coalesce("end_range", "key_range"))
    sorted_df = (
        assigned_df.select(
            explode(overlapping_ranges).alias("range"), *urls_df.columns, "action"
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
    )
    id_type = dict(urls_df.dtypes)["page_id"]
    schema = f"page_id {id_type}, host STRING, path STRING, rule STRING, verdict STRING"
    return sorted_df.mapInArrow(
        lambda batches: _sweep_rule_intervals(batches, default), schema
    )


def host_key(host: Column) -> Column:
    """Return the host's labels in reverse order, each followed by a dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _add_url_keys(pages: DataFrame) -> DataFrame:
    """Parse each URL into its host, path and salted sort key.

    The salt spreads a host across partitions. It has no dots, so the key stays in the same intervals.
    """
    url = coalesce(col("url"), lit(""))
    host = lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    return pages.select(
        "page_id",
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        concat(host_key(host), F.hex(xxhash64("page_id", "url"))).alias("key"),
    )


def _add_rule_intervals(rules: DataFrame) -> DataFrame:
    """Normalise the rules and add the interval ``[key, end)`` that each one covers.

    ``end`` is the key with its trailing dot replaced by a slash, the next ASCII character.
    """
    host = lower_ascii(col("host"))
    return rules.filter(col("host") != "").select(
        host.alias("host"),
        coalesce(col("path"), lit("")).alias("path"),
        when(lower("action") == ALLOW, ALLOW).otherwise(BLOCK).alias("action"),
        host_key(host).alias("key"),
        regexp_replace(host_key(host), r"\.\z", "/").alias("end"),
    )


def _range_boundaries(urls_df: DataFrame) -> list[str]:
    n_ranges = get_shuffle_partitions(urls_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(1, urls_df.count()))
    sample_df = urls_df.sample(fraction, seed=0).select(
        substring("key", 1, _BOUNDARY_LENGTH)
    )
    keys = sorted(key for (key,) in sample_df.collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


@dataclass
class _HostRules:
    """The rules of one host, indexed by path prefix."""

    key: str
    host: str
    actions: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, action: str) -> None:
        if self.actions.get(path) != BLOCK:
            self.actions[path] = action
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if length <= len(path) and (action := self.actions.get(path[:length])):
                yield self.host + path[:length], action


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match sorted URLs to rules, keeping a stack of the intervals that contain the current key."""
    stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "action")
        )
        for key, host, path, action in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if action:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, action)
            else:
                matches = (
                    match for rules in reversed(stack) for match in rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, default)
                )
                matched_rules.append(rule)
                verdicts.append(verdict)
        url_batch = batch.filter(batch["action"].is_null()).select(
            ["page_id", "host", "path"]
        )
        url_batch = url_batch.append_column(
            "rule", pa.array(matched_rules, pa.string())
        )
        yield url_batch.append_column("verdict", pa.array(verdicts, pa.string()))
