"""Row-wise secret detection and redaction using only Spark built-in functions, with no shuffle.

Known formats are matched by regex. Keys in unknown formats are detected by entropy: a long run of
one character class is a secret if any window of it has high Shannon entropy, unless it matches the
allow-list.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from arealens.functions.sql import quote
from arealens.llm.texts import sanitize_text, explode_structs

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose capture ``group`` holds the secret and must end where the match ends."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for an ASCII ``alphabet``.

    A run is a secret if any ``window`` consecutive characters have an entropy of at least
    ``min_bits`` per character.
    """

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Base64 (standard and URL-safe), base36 (uppercase and lowercase) and hex. Each threshold is about
# two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.75),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(string.hexdigits, 20, 3.0),
)

# Candidates that contain a match for any of these are ignored, regardless of their entropy.
ALLOW_LIST = (
    # Placeholders and sequential characters.
    "(?i:example|placeholder|changeme|abcdefgh|12345678)",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, identifiers and paths: no letter follows a digit, and capitals only start words.
    "^(?!.*(?:[0-9][A-Za-z]|[A-Z]{2}[a-z]|[a-z][A-Z]{2}))",
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based, in code points, and ends are exclusive. Findings are sorted by start,
    then by pattern order, with ``entropy`` findings last. Different kinds may overlap. The
    allow-list never suppresses a pattern match. Null or empty texts have no findings, and long
    texts are scanned in full. All rows are preserved, including duplicates, and an existing
    ``secrets`` column is overwritten.

    By default a pattern's finding spans only the secret. With ``whole_matches`` it spans the entire
    match, so an assignment starts at the key name.
    """
    kinds = lit([pattern.kind for pattern in patterns] + [ENTROPY_KIND])
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def scan_text(text: Column) -> Column:
        spans = [_pattern_spans(text, pattern, whole_matches) for pattern in patterns]
        if classes:
            spans.append(_entropy_spans(text, classes, allow_regex))
        ranked = sort_array(
            concat(*(_with_rank(col, rank) for rank, col in enumerate(spans)))
        )
        return transform(
            ranked, lambda s: _struct(kind=kinds[s.rank], start=s.start, end=s.end)
        )

    secrets = _struct(secrets=_let(sanitize_text(text_col), scan_text))
    return explode_structs(docs, F.array(secrets), ["secrets"])


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Run ``find_secrets`` and replace each group of overlapping findings with ``mask``.

    Texts without findings, including nulls, are left unchanged.
    """
    scanned = find_secrets(docs, patterns, classes, allow_list, text_col)
    redacted = _mask_spans(sanitize_text(text_col), F.col("secrets"), mask)
    original = F.col(quote(text_col))
    return scanned.withColumn(
        text_col, when(size("secrets") > 0, redacted).otherwise(original)
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a ``char_class`` run, in bits per character.

    A window with counts c has entropy log2(w) - sum(c log2 c) / w. Sliding it changes two counts,
    and therefore two terms of the sum. The counts are stored as the characters of a string, because
    ``overlay`` updates one of them much faster than an array can be rebuilt.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    if not 0 < window < 128:
        raise ValueError("A window takes 1 to 127 characters.")
    terms = lit([count * math.log2(max(count, 1)) for count in range(window + 1)])

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = F.ascii(substring(state.counts, symbol, 1))
        return _struct(
            counts=overlay(state.counts, F.char(count + delta), symbol),
            total=state.total + terms[count + delta] - terms[count],
            least=state.least,
        )

    def add_symbol(state: Column, symbol: Column) -> Column:
        return update_count(state, symbol, 1)

    def update_min(state: Column) -> Column:
        return state.withField("least", least(state.least, state.total))

    def scan(symbols: Column) -> Column:
        empty = _struct(
            counts=lit("\0" * len(alphabet)), total=lit(0.0), least=lit(math.inf)
        )
        initial_state = aggregate(
            F.slice(symbols, 1, window), empty, add_symbol, update_min
        )
        steps = transform(
            F.slice(symbols, window + 1, size(symbols)),
            lambda symbol, i: _struct(leaves=symbols[i], enters=symbol),
        )

        def slide(state: Column, step: Column) -> Column:
            next_state = _let(
                update_count(state, step.leaves, -1),
                lambda s: add_symbol(s, step.enters),
            )
            return _let(next_state, update_min)

        return math.log2(window) - aggregate(steps, initial_state, slide).least / window

    return _let(
        transform(split(run, ""), lambda char: instr(lit(alphabet), char)), scan
    )


def _pattern_spans(text: Column, pattern: SecretPattern, whole_matches: bool) -> Column:
    def meets_min_length(secret: Column) -> Column:
        return length(secret) >= pattern.min_length

    return _find_spans(
        text, pattern.regex, pattern.group, meets_min_length, whole_matches
    )


def _entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_regex: str
) -> Column:
    def find_class_spans(char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            # The tolerance stops rounding error in the running sum from deciding an exact tie.
            is_high_entropy = (
                max_window_entropy(run, char_class) > char_class.min_bits - 1e-9
            )
            return ~run.rlike(allow_regex) & is_high_entropy

        return _find_spans(
            text, _build_run_regex(char_class.alphabet, char_class.window), 0, is_secret
        )

    # Most texts contain no long run, so prefilter with a single regex covering all classes.
    any_run_regex = _build_run_regex(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    spans = array_distinct(concat(*map(find_class_spans, classes)))
    return when(text.rlike(any_run_regex), spans).otherwise(F.array())


def _build_run_regex(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_spans(
    text: Column,
    regex: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return spans for the leftmost, non-overlapping matches whose ``group`` passes ``predicate``.

    A span covers the group, or the entire match with ``whole_matches``. Spark does not return match
    offsets, so they are computed as the cumulative length of the segments ending at each match.
    """

    def locate(secrets: Column) -> Column:
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{regex})"), 0)
        ends = _prefix_scan(
            transform(segments, lambda s: length(s)), lambda a, b: a + b
        )
        matches = (
            regexp_extract_all(text, lit(regex), 0)
            if whole_matches and group
            else secrets
        )

        def to_span(match: Column, end: Column) -> Column:
            return _struct(start=end - length(match), end=end)

        spans = F.filter(
            zip_with(matches, ends, to_span), lambda _, i: predicate(secrets[i])
        )
        return when(size(secrets) > 0, spans).otherwise(F.array())

    return _let(regexp_extract_all(text, lit(regex), group), locate)


def _with_rank(spans: Column, rank: int) -> Column:
    return transform(spans, lambda s: _struct(start=s.start, rank=lit(rank), end=s.end))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace ``spans`` with ``mask``, slicing in UTF-32 for constant-time offset lookups."""

    def assemble(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = when(i > 0, max_ends[i - 1]).otherwise(0)
            starts_group = (i == 0) | (span.start > prev_end)
            return when(
                starts_group, concat(slice_text(prev_end, span.start), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    ends = _prefix_scan(spans.end, greatest)
    return _let(
        encode(text, "UTF-32"), lambda utf32: _let(ends, lambda e: assemble(utf32, e))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by doubling strides, since appending to an array is quadratic."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")

        def combine_at(total: Column, i: Column) -> Column:
            return when(i >= stride, combine(totals[i - stride], total)).otherwise(
                total
            )

        return transform(totals, combine_at)

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, scan_step)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
