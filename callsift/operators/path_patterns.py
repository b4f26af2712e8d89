"""Match route regexes in a single dialect, without letting any path crash or hang an executor.

The dialect is RE2's. A regex must match the whole path, and a dot also matches a newline. Java's
engine recurses on each group repetition and backtracks over overlapping quantifiers, so a long path
can cause a stack overflow or catastrophic backtracking. It runs only *plain* regexes, which do
neither and have the same semantics in both engines. All others run in Arrow's RE2. So every match
takes linear time, and the choice of engine depends only on the regex, never on the path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators import backtracking

# Anchors a rule's regex. The empty group at the end gives every pattern a group 1 to extract.
FULL_MATCH_TEMPLATE = r"(?s)\A(?:%s)()\z"
# Maximum distinct regexes to classify on the driver while planning; above this, executors do it.
MAX_EXAMINED_IN_PLAN = 1000


def is_plain(regex: str) -> bool:
    """Return whether a regex is safe to run in the JVM."""
    return is_valid(regex) and backtracking.is_linear(regex)


def is_plain_column(rules: DataFrame, regex: Column) -> Column:
    """Return a boolean column that evaluates ``is_plain`` for each regex in a table."""

    def is_plain_batch(regexes: pa.Array) -> pa.Array:
        encoded = regexes.dictionary_encode()
        return pa.array(map(is_plain, encoded.dictionary.to_pylist()), pa.bool_()).take(
            encoded.indices
        )

    regex_to_check = F.when(
        ~regex.rlike(backtracking.FIXED_SEQUENCE_PATTERN), regex
    ).otherwise("")
    distinct_regexes = (
        rules.select(regex_to_check)
        .distinct()
        .limit(MAX_EXAMINED_IN_PLAN + 1)
        .collect()
    )
    if len(distinct_regexes) > MAX_EXAMINED_IN_PLAN:
        return F.arrow_udf(is_plain_batch, "boolean")(regex_to_check)
    return ~regex.isin([text for (text,) in distinct_regexes if not is_plain(text)])


def is_valid(regex: str) -> bool:
    """Return whether RE2 accepts a regex, both as written and anchored."""
    try:
        for pattern in regex, FULL_MATCH_TEMPLATE % regex:
            pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:
        return False
    return True


def extract_first_groups(path: Column, regexes: Column) -> Column:
    """Map each of the distinct ``regexes`` matching ``path`` to its first capture group, using RE2.

    An invalid regex matches nothing, and a row without regexes does not send its path to Python.
    """
    candidate_regexes = F.coalesce(regexes, F.array())
    input_path = F.when(F.size(candidate_regexes) > 0, F.make_valid_utf8(path))
    return F.arrow_udf(_extract_first_groups_batch, "map<string,string>")(
        input_path, candidate_regexes
    )


def _extract_first_groups_batch(paths: pa.Array, regexes: pa.Array) -> pa.Array:
    flat_regexes = regexes.flatten()
    row_indices = np.asarray(pc.list_parent_indices(regexes))
    groups = np.full(len(flat_regexes), "", object)
    match_mask = np.zeros(len(flat_regexes), bool)
    by_regex = pa.table(
        {"regex": flat_regexes, "place": np.arange(len(flat_regexes))}
    ).group_by("regex")
    for regex, indices in zip(
        *by_regex.aggregate([("place", "list")]).to_pydict().values()
    ):
        if is_valid(regex):
            candidate_paths = paths.take(row_indices[indices])
            pattern = FULL_MATCH_TEMPLATE % regex
            match_mask[indices] = pc.match_substring_regex(
                candidate_paths, pattern
            ).fill_null(False)
            groups[indices] = pc.replace_substring_regex(
                candidate_paths, pattern, r"\1"
            )
    offsets = np.searchsorted(
        row_indices[match_mask], np.arange(len(paths) + 1)
    ).astype(np.int32)
    matched_groups = pa.array(groups[match_mask], pa.string())
    return pa.MapArray.from_arrays(
        offsets, flat_regexes.filter(match_mask), matched_groups
    )
