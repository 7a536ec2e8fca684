"""Secret scanning that links related parts of a credential.

Strong detector matches are always reported. Weak matches, such as a user name, a host or a
high-entropy token, are too noisy on their own, so they are reported only when an interval join
finds a complementary part in the same scope: a paragraph, or a section of a config file.
Scopes never span documents, so the join runs locally within each row and needs no shuffle.
Python's regex engine tries each pattern at every character, so a single linear-time RE2 pass over
the combined patterns first filters out texts that cannot contain a reportable match.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.documents import doc_id, make_text_udf, text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A blank line, a YAML document separator, or an INI section header.
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:(?:---|\[[\w .-]+\])[ \t]*)?\r?(?=\n)")

# Common key alphabets and their sizes. In hexadecimal keys, hyphens are only separators, as in a
# UUID. A key may have a short prefix such as ``0x`` or ``live_``.
_ALPHABETS = [
    (re.compile(rf"(?:0x|[A-Za-z_]{{1,12}}[_-])??({key_pattern})=*"), size)
    for key_pattern, size in (
        ("[0-9]{16,}", 10),
        ("(?:[0-9A-Fa-f]-?){16,}+", 16),
        ("[0-9A-Z]{16,}|[0-9a-z]{16,}", 36),
        ("[0-9A-Za-z+/_-]{16,}", 64),
    )
]
# Tolerance in bits below a random key's expected entropy: about four standard deviations.
_ENTROPY_SLACK = 0.5


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part.

    Matches are leftmost and non-overlapping. A match is dropped if its value (the pattern's last
    group, or the whole match if there are no groups) is shorter than ``min_length`` or has fewer
    than ``min_entropy`` bits per character. A lower-entropy value is still accepted if its entropy
    is close to that of a random string with the same alphabet and length.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    min_length: int = 0
    min_entropy: float = 0.0

    def find(self, content: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each match that passes the length and entropy checks."""
        for match in re.finditer(self.pattern, content, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and _has_high_entropy(
                value, self.min_entropy
            ):
                yield match.span()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_WORD_START = "(?<![a-z])"

# Default detectors: three strong ones, then the weak ones. With ``_WORD_START`` removed, each
# pattern must be valid in RE2 and match there wherever it matches in Python.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "opaque", SECRET, r"[A-Za-z0-9+/_-]{32,}={0,2}", weak=True, min_entropy=4.3
    ),
    Detector(
        "passcode",
        SECRET,
        rf"(?i){_WORD_START}(pwd|pass|pin|key){_ASSIGNMENT_PATTERN}([^\s\"',;]{{4,}})",
        weak=True,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", weak=True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i){_WORD_START}(user(?:_?name)?|login|uid|(?:client|account|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]+)",
        weak=True,
    ),
    Detector("url", ENDPOINT, r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", weak=True),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i){_WORD_START}(host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]+(?::\d+)?)",
        weak=True,
    ),
)


class CredentialPart(NamedTuple):
    """A match span in code points (end exclusive), with the start of its linked part, if any."""

    kind: str
    role: str
    weak: bool
    start: int
    end: int
    partner_start: int | None = None


_PARTS_SCHEMA = (
    "array<struct<kind: string, role: string, weak: boolean,"
    " start: long, end: long, partner_start: long>>"
)


@dataclass(frozen=True)
class CredentialScanner:
    """Runs detectors over a text and links complementary credential parts.

    A secret links to an identifier or an endpoint, and vice versa. ``reach`` is the maximum gap in
    characters between linked parts. If it is None, parts can link anywhere within their scope.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    reach: int | None = None

    def cue(self) -> str | None:
        """Return an RE2 prefilter pattern that matches every text with a reportable part.

        Such a text always contains a secret or a strong match. Returns None if any secret or strong
        detector uses a custom pattern, since RE2 may interpret it differently.
        """
        patterns = [d.pattern for d in self.detectors if d.role == SECRET or not d.weak]
        if not set(patterns) <= {detector.pattern for detector in DETECTORS}:
            return None
        return "|".join(
            f"(?:{pattern.replace(_WORD_START, '')})" for pattern in patterns
        )

    def scan(self, content: str) -> list[CredentialPart]:
        """Return the reportable parts, sorted by start offset and then by detector order."""
        secrets = self._find(content, [d for d in self.detectors if d.role == SECRET])
        context_detectors = [
            d for d in self.detectors if d.role != SECRET and (secrets or not d.weak)
        ]
        context_parts = self._find(content, context_detectors)
        parts = (
            self._link(content, secrets, context_parts)
            if secrets and context_parts
            else secrets + context_parts
        )
        kinds = [detector.kind for detector in self.detectors]
        reported = [
            part for part in parts if not part.weak or part.partner_start is not None
        ]
        return sorted(reported, key=lambda part: (part.start, kinds.index(part.kind)))

    def redact(self, content: str, replacement: str) -> str | None:
        """Replace each contiguous run of reported parts, or return None if there are none."""
        segments, last_end = [], 0
        for part in self.scan(content):
            if part.start > last_end or not segments:
                segments += [content[last_end : part.start], replacement]
            last_end = max(last_end, part.end)
        return "".join([*segments, content[last_end:]]) if segments else None

    @staticmethod
    def _find(content: str, detectors: list[Detector]) -> list[CredentialPart]:
        parts = [
            CredentialPart(d.kind, d.role, d.weak, *span)
            for d in detectors
            for span in d.find(content)
        ]
        return sorted(parts, key=lambda part: part.start)

    def _link(
        self,
        content: str,
        secrets: list[CredentialPart],
        context_parts: list[CredentialPart],
    ) -> Iterator[CredentialPart]:
        scope_boundaries = [match.end() for match in _SCOPE_BREAK.finditer(content)]
        parts_by_scope = defaultdict(lambda: ([], []))
        for side, parts in enumerate((secrets, context_parts)):
            for part in parts:
                parts_by_scope[bisect_right(scope_boundaries, part.start)][side].append(
                    part
                )
        for left, right in parts_by_scope.values():
            yield from self._interval_join(left, right)
            yield from self._interval_join(right, left)

    def _interval_join(
        self, parts: list[CredentialPart], partners: list[CredentialPart]
    ) -> Iterator[CredentialPart]:
        """Link each part to the nearest of the sorted ``partners``, if one is within ``reach``."""
        starts = [partner.start for partner in partners]
        running_max_by_end = list(
            accumulate(partners, lambda acc, x: x if x.end > acc.end else acc)
        )
        for part in parts:
            next_idx = bisect_left(starts, part.end)
            candidates = (
                running_max_by_end[max(0, next_idx - 1) : next_idx]
                + partners[next_idx : next_idx + 1]
            )
            gaps = [
                (max(p.start - part.end, part.start - p.end), p.start)
                for p in candidates
            ]
            is_linked = gaps and (self.reach is None or min(gaps)[0] <= self.reach)
            yield part._replace(partner_start=min(gaps)[1]) if is_linked else part


def find_credentials(
    documents: DataFrame, scanner: CredentialScanner = CredentialScanner()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``parts``, a list of ``CredentialPart`` records.

    The records contain no secret values. Null and empty texts have no parts, and long texts are
    scanned in full. Rows are scanned independently, so duplicate rows and null ids pass through
    and empty input returns no rows. Other columns are ignored.
    """
    scan_udf = make_text_udf(scanner.scan, _PARTS_SCHEMA, scanner.cue(), otherwise=[])
    return documents.select(doc_id(), scan_udf(text()).alias("parts"))


def redact_credentials(
    documents: DataFrame,
    scanner: CredentialScanner = CredentialScanner(),
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the matches that ``find_credentials`` reports, keeping all rows and columns.

    For redacted rows, ``length_column`` is set to the new text length if that column exists.
    Rows with no reported matches are unchanged, including those with null text.
    """
    redact_udf = make_text_udf(
        lambda content: scanner.redact(content, replacement), "string", scanner.cue()
    )
    redacted_text = F.col("redacted")
    redacted_row = F.col("row").withField("text", redacted_text)
    if length_column in documents.columns:
        length = F.length(redacted_text).cast(documents.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    scanned_df = documents.select(
        F.struct("*").alias("row"), redact_udf(text()).alias("redacted")
    )
    output_row = F.when(redacted_text.isNull(), F.col("row")).otherwise(redacted_row)
    return scanned_df.select(output_row.alias("row")).select("row.*")


def _has_high_entropy(value: str, min_entropy: float) -> bool:
    if _entropy(value) >= min_entropy:
        return True
    for alphabet, size in _ALPHABETS:
        if match := alphabet.fullmatch(value):
            key = match[1].replace("-", "") if size == 16 else match[1]
            if _entropy(key) >= _expected_entropy(size, len(key)) - _ENTROPY_SLACK:
                return True
    return False


@cache
def _expected_entropy(size: int, length: int) -> float:
    """Return the mean ``_entropy`` of ``length`` uniform draws from ``size`` symbols."""
    if length > 8 * size:
        # Miller's approximation, which is accurate once every symbol is expected several times.
        return math.log2(size) - (size - 1) / (2 * length * math.log(2))
    frequency_probs = {
        n / length: math.comb(length, n) * size**-n * (1 - 1 / size) ** (length - n)
        for n in range(1, length + 1)
    }
    return -size * sum(
        prob * freq * math.log2(freq) for freq, prob in frequency_probs.items()
    )


def _entropy(value: str) -> float:
    frequencies = [count / len(value) for count in Counter(value).values()]
    return -sum(freq * math.log2(freq) for freq in frequencies)
