"""Detect and redact credentials in text using only built-in expressions, without a shuffle.

Fixed patterns detect secrets with known formats. An entropy scan also flags random-looking strings: a window slides
over every long run of one character class, and its Shannon entropy is updated from the counts of the two characters
that enter and leave it. An allowlist suppresses false positives from the entropy scan, but never a pattern match.
"""

import operator
import string
from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from logscope.llm.arrays import bind, scan
from logscope.llm.texts import text_or_empty

# Span kinds, in the order used to break ties between spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

# Patterns for a value assigned to a name such as "password", a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
# Prefilter on the end of an assignment, which is much faster to search for than its beginning.
_ASSIGNED_VALUE = rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{_MIN_ASSIGNED_LENGTH}}}"""

# Entropy terms are summed as fixed-point integers so that rounding error does not accumulate over a long string.
_FIXED_POINT_SCALE = 1 << 32
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits`` of entropy each."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Return a regex that matches whole runs of at least ``window`` characters."""
        # Java tests single characters against a bit set, which is faster than testing ranges.
        escaped_chars = "".join(
            rf"\x{{{ord(character):x}}}" for character in sorted(set(self.alphabet))
        )
        return f"[{escaped_chars}]{{{self.window},}}"


_PATTERN_RUNS = CharacterClass(
    string.ascii_letters + string.digits, window=16, min_bits=0
)


@dataclass(frozen=True)
class EntropyRule:
    """The character classes to scan, and allowlist regexes that exempt any run containing a match."""

    classes: tuple[CharacterClass, ...] = (
        CharacterClass(string.hexdigits, window=20, min_bits=3.0),
        CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
        CharacterClass(
            string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
        ),
    )
    allowed: tuple[str, ...] = (
        # Placeholders and sequential characters.
        r"(?i)example|sample|dummy|placeholder|changeme|x{6}|abcdefgh|01234567",
        # UUIDs.
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        # Plain words and numbers, alone or joined as in paths, slugs and constants.
        r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[+/_-]|$))++$",
        # Identifiers in camel case.
        r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]{0,4}$",
    )


def secret_spans(text: Column, rule: EntropyRule = EntropyRule()) -> Column:
    """Return the secrets in a non-null text as an array of ``kind``, ``start`` and ``end``, sorted by start, then kind.

    Offsets are 0-based code point positions, and the end is exclusive. Each pattern's matches are leftmost and do not
    overlap; an assignment's span includes the name. An entropy span covers the whole run around a high-entropy window.
    """

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1)))

    def resolve_kind_name(span: Column) -> Column:
        kind = array(*map(lit, KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def find_run_spans(runs: Column) -> Column:
        detectors = [("access", _ACCESS_KEY, isnotnull), ("hex", _HEX, isnotnull)]
        detectors += [
            (
                "entropy",
                char_class.pattern,
                _build_entropy_predicate(char_class, rule.allowed),
            )
            for char_class in rule.classes
        ]
        return concat(
            *(
                _find_match_spans(
                    _prefilter_text(runs.rlike(detector[1]), text), *detector
                )
                for detector in detectors
            )
        )

    # Every kind except assignments occurs within a long run. Extract the runs once so most texts need no further pass.
    alphabet = "".join(
        char_class.alphabet for char_class in (_PATTERN_RUNS, *rule.classes)
    )
    combined_class = CharacterClass(
        alphabet,
        min(char_class.window for char_class in (_PATTERN_RUNS, *rule.classes)),
        min_bits=0,
    )
    all_spans = concat(
        _find_match_spans(
            _prefilter_text(text.rlike(_ASSIGNED_VALUE), text),
            "assign",
            _ASSIGNMENT,
            has_long_value,
        ),
        bind(
            array_join(regexp_extract_all(text, lit(combined_class.pattern), 0), "\n"),
            find_run_spans,
        ),
    )
    return transform(bind(sort_array(all_spans), deduplicate_sorted), resolve_kind_name)


def scan_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` column with the :func:`secret_spans` of each full text.

    Every row gets its own result, including duplicates and rows with a null id. A null or empty text has no spans.
    """
    return docs.select("doc_id", secret_spans(text_or_empty(), rule).alias("spans"))


def redact_secrets(
    docs: DataFrame, rule: EntropyRule = EntropyRule(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping or adjacent secret spans in ``text`` with a single ``mask``.

    All rows and columns are preserved. Texts without secrets are unchanged, and a null text stays null.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a code point's byte offset is known without scanning the preceding text.
        masked = bind(
            encode(text, "UTF-32"),
            lambda utf32_text: array_join(_split_around_spans(spans, utf32_text), mask),
        )
        return when(size(spans) > 0, masked).otherwise(text)

    return docs.withColumn("text", bind(secret_spans(text_or_empty(), rule), redact))


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of ``run``, in bits per character.

    The run must consist of characters from ``char_class`` and be at least one window long. For counts ``c`` in a window
    of size ``w``, the entropy is ``log2(w) - sum(c * log2(c)) / w``. Each step updates only two terms.
    """
    entropy_terms = array(
        *(
            lit(round(n * log2(max(n, 1)) * _FIXED_POINT_SCALE)).cast("long")
            for n in range(char_class.window + 1)
        )
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]

        def term_delta(symbol: Column, count_delta: int) -> Column:
            return coalesce(
                get(entropy_terms, get(counts, symbol) + count_delta)
                - get(entropy_terms, get(counts, symbol)),
                lit(0),
            )

        def update_count(n: Column, symbol: Column) -> Column:
            return (
                n + (symbol == entering).cast("int") - (symbol == leaving).cast("int")
            )

        total = state["total"] + when(entering == leaving, 0).otherwise(
            term_delta(entering, 1) + term_delta(leaving, -1)
        )
        return build_state(
            transform(counts, update_count),
            total,
            when(step["full"], least(state["least"], total)),
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            leaving = coalesce(get(symbols, i - char_class.window), lit(-1))
            return struct(
                symbol.alias("entering"),
                leaving.alias("leaving"),
                (i >= char_class.window - 1).alias("full"),
            )

        return transform(symbols, build_step)

    symbols = transform(
        split(run, ""),
        lambda character: position(character, lit(char_class.alphabet)) - 1,
    )
    initial_state = build_state(
        array_repeat(lit(0), len(char_class.alphabet)),
        lit(0).cast("long"),
        lit(None).cast("long"),
    )
    return log2(char_class.window) - aggregate(
        bind(symbols, build_steps), initial_state, slide_window
    )["least"] / float(_FIXED_POINT_SCALE * char_class.window)


def _build_entropy_predicate(
    char_class: CharacterClass, allowlist: tuple[str, ...]
) -> Callable[[Column], Column]:
    def is_likely_secret(run: Column) -> Column:
        is_flagged = peak_entropy(run, char_class) >= char_class.min_bits
        for pattern in allowlist:
            is_flagged = ~run.rlike(pattern) & is_flagged
        return is_flagged

    return is_likely_secret


def _prefilter_text(may_match: Column, text: Column) -> Column:
    return when(may_match, text).otherwise("")


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are running sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        kind_index = lit(KINDS.index(kind))
        return when(
            predicate(match),
            struct(start.alias("start"), kind_index.alias("kind"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        accepted_spans = F.filter(
            zip_with(matches, end_offsets, build_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, accepted_spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _split_around_spans(spans: Column, utf32_text: Column) -> Column:
    """Return the text segments before, between and after the sorted spans; null where spans are adjacent or overlap."""

    def decode_segment(start: Column, end: Column) -> Column:
        return decode(
            concat(
                lit(_UTF32_BOM), substring(utf32_text, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def extract_segments(running_max_ends: Column) -> Column:
        def segment_after_span(start: Column, i: Column) -> Column:
            next_start = get(spans, i + 1)["start"]
            remaining_text = decode_segment(start, (length(utf32_text) / 4).cast("int"))
            return when(next_start.isNull(), remaining_text).when(
                next_start > start, decode_segment(start, next_start)
            )

        return concat(
            array(decode_segment(lit(0), spans[0]["start"])),
            transform(running_max_ends, segment_after_span),
        )

    return bind(scan(spans["end"], greatest), extract_segments)
