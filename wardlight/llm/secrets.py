"""Detect and redact credentials in text using only built-in Spark functions.

Three regex rules detect secrets with a known format. For the rest, two character-level Markov
chains are trained, one on random strings and one on ordinary identifiers, and every long token is
scored by its likelihood ratio. A scan is a single projection, so it needs no shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import spans
from wardlight.llm.rows import text_or_empty

# Regex rules: credential assignments, cloud access key ids and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "markov"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
# State 0 is the start of a token, or any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_MILLIBITS_PER_BIT = 1000

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretModel:
    """Character transition likelihood ratios of random strings versus ordinary identifiers.

    ``ratios`` holds the log-likelihood ratios in thousandths of a bit. Its size is fixed by the
    alphabet, so it is embedded in the query plan as a literal.
    """

    ratios: tuple[int, ...]

    def bits_per_character(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio. Positive values suggest a random string."""
        ratio_table = F.from_json(F.lit(json.dumps(self.ratios)), "array<int>")
        total_millibits = F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + ratio_table[transition],
        )
        return F.try_divide(total_millibits / _MILLIBITS_PER_BIT, F.length(token))


def train_secret_model(samples: DataFrame, smoothing: float = 0.05) -> SecretModel:
    """Fit both chains to ``samples`` of ``token`` and ``is_secret``; see ``build_secret_samples``.

    Spark counts the transitions, of which there are at most 4,624 per chain. Probabilities are
    mixed with a uniform distribution weighted by ``smoothing``. Rows with a null are ignored. If
    either chain has no transitions from a character, its log ratios are zero, so a model trained
    without samples detects nothing.
    """
    transitions = samples.select(
        "is_secret", F.explode(_transition_indices(F.col("token"))).alias("step")
    )
    counts = Counter(
        {
            (label, transition): n
            for label, transition, n in transitions.groupBy(transitions.columns)
            .count()
            .collect()
        }
    )
    outgoing_counts: Counter = Counter()
    for (label, transition), n in counts.items():
        outgoing_counts[label, transition // _NUM_STATES] += n

    def compute_log_ratio(transition: int) -> int:
        totals = {
            label: outgoing_counts[label, transition // _NUM_STATES]
            for label in (True, False)
        }
        if not all(totals.values()):
            return 0
        secret_prob, ordinary_prob = (
            (1 - smoothing) * counts[label, transition] / total
            + smoothing / _NUM_STATES
            for label, total in totals.items()
        )
        return round(_MILLIBITS_PER_BIT * math.log2(secret_prob / ordinary_prob))

    return SecretModel(tuple(map(compute_log_ratio, range(_NUM_STATES**2))))


def _transition_indices(token: Column) -> Column:
    """Encode each (previous, current) character pair of a token as an index into the model."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )
    return spans.let(
        states,
        lambda bound_states: F.transform(
            bound_states,
            lambda state, i: F.coalesce(F.get(bound_states, i - 1), F.lit(0))
            * _NUM_STATES
            + state,
        ),
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 1.0
) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``end`` and ``kind`` of every match in ``text``.

    Offsets are in code points. A rule's span covers its whole match, so an assignment's span starts
    at the name. The model flags each token of 16 or more characters that scores at least
    ``min_bits`` per character. Each kind is detected independently, so spans may overlap. They are
    sorted by start, then by kind: ``assign``, ``access``, ``hex``, ``markov``.

    Null or empty text has no matches. Rows are processed independently, so null ids and duplicate
    rows pass through. An existing ``secrets`` column is overwritten and all other columns are
    preserved. Empty input returns an empty result.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(text_or_empty(), model, min_bits)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 1.0,
    replacement: str = REDACTED,
) -> DataFrame:
    """Merge and redact the spans of ``text`` that ``find_secrets`` reports.

    For assignments, only the value is redacted. Everything else is preserved, including nulls.
    """
    text = F.col("text").cast("string")
    merged_spans = spans.merged(
        _find_secret_spans(text_or_empty(), model, min_bits, values_only=True)
    )
    return docs.withColumn("text", spans.replace_spans(text, merged_spans, replacement))


def _find_secret_spans(
    text: Column, model: SecretModel, min_bits: float, values_only: bool = False
) -> Column:
    def value_length(assignment: Column) -> Column:
        return F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))

    assignments = spans.find_matches(
        text,
        ASSIGNMENT_PATTERN,
        lambda match: value_length(match) >= MIN_ASSIGNED_LENGTH,
    )
    if values_only:
        assignments = F.transform(
            assignments,
            lambda match: spans.span(
                match["end"] - value_length(match["value"]), match["end"]
            ),
        )
    matches_by_kind = [
        assignments,
        spans.find_matches(text, ACCESS_KEY_PATTERN),
        spans.find_matches(text, HEX_STRING_PATTERN),
        spans.find_matches(
            text,
            TOKEN_PATTERN,
            lambda token: model.bits_per_character(token) >= min_bits,
        ),
    ]

    def to_sort_keys(matches: Column, kind_index: int) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(kind_index).alias("kind"),
                match["end"].alias("end"),
            ),
        )

    sorted_matches = F.sort_array(
        F.concat(
            *[to_sort_keys(matches, n) for n, matches in enumerate(matches_by_kind)]
        )
    )
    kind_names = F.lit([*RULE_KINDS, MODEL_KIND])
    return F.transform(
        sorted_matches,
        lambda match: spans.span(
            match["start"], match["end"], kind=kind_names[match["kind"]]
        ),
    )
