"""Scoring formulas: BM25 text relevance (Robertson and Zaragoza, 2009) and the blend of rating signals."""

from dataclasses import dataclass

# BM25 term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

SIGNALS = ("rating", "cluster_mean", "predicted_rating")

# Fallback used when a signal is null.
DEFAULT_SIGNAL_VALUE = 1.0


def inverse_document_frequency(doc_freq: str, doc_count: str | int) -> str:
    """Compute the BM25 IDF of a term that appears in ``doc_freq`` of ``doc_count`` documents."""
    return f"ln(1 + ({doc_count} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"


def bm25_term_weight(term_freq: str, doc_length: str, avg_doc_length: float) -> str:
    """Compute the BM25 weight of a term that occurs ``term_freq`` times in a document of ``doc_length`` tokens."""
    return f"({K1 + 1}D * {term_freq} / ({term_freq} + {K1}D * ({1 - B}D + {B}D * {doc_length} / {avg_doc_length!r}D)))"


def signal_sums() -> str:
    """Build aggregate expressions for ``doc_count`` and the sum of each signal over a group of index rows."""
    sum_exprs = (
        f"sum(coalesce({name}, {DEFAULT_SIGNAL_VALUE}D)) AS {name}" for name in SIGNALS
    )
    return ", ".join(["count(*) AS doc_count", *sum_exprs])


@dataclass(frozen=True)
class Blend:
    """Weights for personalised search, which scores an index row as ``boost * text relevance * factor``.

    With ``S`` the weighted sum of the three signals, the factor is ``(user + S) / own_divisor`` for the querying
    user's own rows and ``S / other_divisor`` otherwise. Mode ``"sum"`` does not normalise, so the user's own titles
    rank higher. Mode ``"avg"`` divides by the total applicable weight, counting each signal as 1, so they usually
    rank lower.
    """

    user: float = 50.0
    rating: float = 30.0
    cluster_mean: float = 20.0
    predicted_rating: float = 25.0
    boost: float = 5.0
    mode: str = "avg"

    def __post_init__(self):
        if self.mode not in ("avg", "sum"):
            raise ValueError(f"mode must be 'avg' or 'sum', not {self.mode!r}")

    @property
    def other_divisor(self) -> float:
        return float(len(SIGNALS)) if self.mode == "avg" else 1.0

    @property
    def own_divisor(self) -> float:
        return self.user + len(SIGNALS) if self.mode == "avg" else 1.0

    def weighted(self, sums_alias: str) -> str:
        """Return ``S`` summed over rows, given the alias of a table that contains their ``signal_sums``."""
        return (
            "("
            + " + ".join(
                f"{getattr(self, name)}D * {sums_alias}.{name}" for name in SIGNALS
            )
            + ")"
        )

    def prior(self, title_alias: str) -> str:
        """Return a title's text relevance multiplier for a user with no index rows for that title."""
        return f"({self.boost}D * {self.weighted(title_alias)} / {self.other_divisor}D / {title_alias}.doc_count)"

    def own_prior(self, title_alias: str, own_alias: str) -> str:
        """Return a title's text relevance multiplier for a user whose rows for it are aggregated in ``own_alias``."""
        others_score = f"({self.weighted(title_alias)} - {self.weighted(own_alias)}) / {self.other_divisor}D"
        own_score = f"({self.user}D * {own_alias}.doc_count + {self.weighted(own_alias)}) / {self.own_divisor}D"
        return f"({self.boost}D * ({others_score} + {own_score}) / {title_alias}.doc_count)"
