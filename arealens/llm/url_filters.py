"""URL filtering with a single bit-parallel (Shift-And) automaton for all wildcard rules.

Each glob state is one bit in an array of 64-bit words. Consuming a character advances all globs
with a shift and two masks, vectorized with NumPy over a chunk of URLs. Matching time is linear in
the URL length, regardless of the wildcards.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, regexp_extract, regexp_replace, translate

from arealens.llm.texts import (
    CHUNK_BYTES,
    ROW_BYTES,
    TextBatch,
    map_column,
    sanitize_text,
)

ALLOW, BLOCK = "allow", "block"

_GLOB_TOKEN = re.compile(r"\\.|\*+|.", re.DOTALL)
_STATE_WORDS_PER_CHUNK = 1 << 18
# Characters that are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_MAYBE_NON_CANONICAL_PATTERN = r"%|/\.|^[^/]*([@:]|\.(/|$))"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose canonical host and path fully match one of ``globs``.

    ``?`` matches one character and ``*`` any sequence, both excluding slashes. ``**`` also matches
    slashes, and a backslash escapes the next character. If ``as_written`` is set, the rule is
    matched against the host and path without canonicalization.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]
    as_written: bool = False


# Hosts and paths that rarely contain useful training text.
LOW_VALUE_RULES = (
    UrlRule("gambling", BLOCK, ("*casino**", "*poker**", "*-bets.**", "*betting**")),
    UrlRule("adult", BLOCK, ("*porn**", "*.xxx", "*.xxx/**")),
    UrlRule("spam", BLOCK, ("*spam-**", "*link-farm**", "*cheap-pills**")),
    UrlRule(
        "account",
        BLOCK,
        ("**/login", "**/login/**", "**/wp-admin/**", "**/cart", "**/cart/**"),
    ),
    UrlRule(
        "binary", BLOCK, ("**/*.exe", "**/*.zip", "**/*.jpg", "**/*.png", "**/*.mp4")
    ),
)


def build_site_rules(
    sites: Iterable[tuple[str, str, str]], as_written: bool = False
) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix) tuples, longest first. Subdomains match too."""
    rules = []
    for verdict, host, path in sites:
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", host.lower() + path)
        patterns = [f"{escaped}**"] if path else [escaped, f"{escaped}/**"]
        globs = tuple(
            subdomain + pattern for subdomain in ("", "*.") for pattern in patterns
        )
        rules.append(UrlRule(host + path, verdict, globs, as_written))
    return sorted(rules, key=lambda rule: -len(rule.name))


def canonical(url: str) -> str:
    """Return the canonical form of a host and path.

    Lowercases the host, strips its credentials, port and trailing dot, decodes percent-encoded
    unreserved characters and resolves dot segments.
    """

    def normalize_escape(match: re.Match) -> str:
        character = chr(int(match[1], 16))
        return character if character in _UNRESERVED else match[0].upper()

    host, *segments = re.sub("%([0-9A-Fa-f]{2})", normalize_escape, url).split("/")
    host = re.sub(r"\.?(:[0-9]*)?\Z", "", host.rpartition("@")[2])
    parts = [host.encode().lower().decode()]
    for segment in segments:
        if segment not in (".", ".."):
            parts.append(segment)
        elif segment == ".." and len(parts) > 1:
            parts.pop()
    return "/".join(parts) + "/" * (segments[-1:] in (["."], [".."]))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = LOW_VALUE_RULES,
    default: str = ALLOW,
    bare_hosts: bool = True,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the name of the first matching ``rule``, and its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. ``bare_hosts`` strips its credentials,
    port and trailing dot. The path excludes the query and fragment. Both are empty if the URL is
    null or has no ``://``. Rules are matched against the :func:`canonical` host and path unless
    marked ``as_written``. If none matches, the verdict is ``default``. Duplicate rows are
    preserved, as are input columns other than those four. Empty input gives empty output.
    """
    url_pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(sanitize_text(url_col), url_pattern, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if bare_hosts:
        host = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    names = pa.array([rule.name for rule in rules] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in rules] + [default])
    automata, glob_to_rule = {}, {}
    for as_written in {rule.as_written for rule in rules}:
        indices = [i for i, rule in enumerate(rules) if rule.as_written == as_written]
        automata[as_written] = GlobAutomaton(
            [glob for i in indices for glob in rules[i].globs]
        )
        glob_to_rule[as_written] = np.array(
            [i for i in indices for _ in rules[i].globs] + [len(rules)]
        )
    max_words = max((automaton.words for automaton in automata.values()), default=1)

    def classify_batch(urls: pa.Array) -> dict:
        rule_indices = np.full(len(urls), len(rules))
        for as_written, automaton in automata.items():
            matches = automaton.first_matches(
                TextBatch(urls if as_written else _canonicalize_urls(urls))
            )
            rule_indices = np.minimum(rule_indices, glob_to_rule[as_written][matches])
        return {
            "rule": names.take(rule_indices),
            "verdict": verdicts.take(rule_indices),
        }

    return map_column(
        pages.withColumns({"host": host, "path": path}),
        concat("host", "path"),
        classify_batch,
        "rule string, verdict string",
        chunk_bytes=min(CHUNK_BYTES, ROW_BYTES * _STATE_WORDS_PER_CHUNK // max_words),
    )


def _canonicalize_urls(urls: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(urls, _MAYBE_NON_CANONICAL_PATTERN)
    canonical_urls = pa.array(
        map(canonical, urls.filter(candidate_mask).to_pylist()), urls.type
    )
    return pc.replace_with_mask(urls, candidate_mask, canonical_urls)


class GlobAutomaton:
    """A Shift-And automaton that matches multiple globs with one bit vector.

    Each glob has a start bit followed by one bit per character it consumes. ``*`` and ``**`` are
    self-loops on the preceding bit. No transition leads into a start bit from the bit before it,
    so state never leaks from one glob into the next.
    """

    def __init__(self, globs: Sequence[str]):
        tokens = [_GLOB_TOKEN.findall(glob) for glob in globs]
        # Each character used in a glob has its own masks. All other characters share the last row.
        alphabet = sorted({"/", *(token[-1] for glob in tokens for token in glob)})
        self._named = np.array([ord(character) for character in alphabet], np.uint32)
        symbols = np.append(self._named, -1)
        any_symbol = np.ones(len(symbols), bool)
        non_slash = symbols != ord("/")

        transitions = []
        self_loops = []
        starts = []
        ends = []
        for glob in tokens:
            starts.append(len(transitions))
            transitions.append(~any_symbol)
            self_loops.append(~any_symbol)
            for token in glob:
                if token.startswith("*"):
                    self_loops[-1] = non_slash if token == "*" else any_symbol
                else:
                    transitions.append(
                        non_slash if token == "?" else symbols == ord(token[-1])
                    )
                    self_loops.append(~any_symbol)
            ends.append(len(transitions) - 1)

        self.words = len(transitions) // 64 + 1
        self._ends = np.array(ends, np.int64)
        self._enters, self._loops = (
            self._packed(np.array(bits, bool).reshape(-1, len(symbols)).T)
            for bits in (transitions, self_loops)
        )
        self._start, self._accept = (
            self._packed(np.isin(np.arange(len(transitions)), bits)[None])
            for bits in (starts, ends)
        )

    def first_matches(self, texts: TextBatch) -> np.ndarray:
        """Return each text's first matching glob index, or the glob count if none matches."""
        code_points, offsets = texts.code_points()
        symbols = np.searchsorted(self._named, code_points)
        symbols[self._named.take(symbols, mode="clip") != code_points] = len(
            self._named
        )
        # Sort by descending length so that the active texts are always the leading rows.
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self._start, (len(texts), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbol = symbols[starts[:n_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._loops[symbol]
            state |= shifted & self._enters[symbol]

        accepted = (states & self._accept)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & bits - 1)
        return np.where(
            bits != 0, np.searchsorted(self._ends, lowest_set_bit), len(self._ends)
        )

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, [(0, 0), (0, 64 * self.words - bits.shape[1])])
        return np.ascontiguousarray(
            np.packbits(padded, axis=1, bitorder="little")
        ).view("<u8")
