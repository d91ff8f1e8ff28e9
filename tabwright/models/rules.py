"""Recipe rules. Each rule defines how one raw column is encoded as numeric features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tabwright import functions
from tabwright.functions import sql
from tabwright.functions.lists import SEARCH_FUNCTIONS, TokenMatch, to_searchable

MEDIAN = "median"
MODE = "mode"


def _parse_days_since(
    text: Column, as_of: str, date_format: str | None = None
) -> Column:
    return functions.days_since(functions.parse_date(text, date_format), as_of)


def _parse_sql_expression(_column: Column, expression: str) -> Column:
    return functions.finite(expr(expression))


# Valid values for Number.parse. Each parser takes the column and the rule's options.
PARSERS: dict[str, Callable[..., Column]] = {
    "percent": functions.parse_percent,
    "first_number": functions.first_number,
    "quantity_score": functions.quantity_score,
    "ordinal_score": functions.ordinal_score,
    "list_length": functions.list_length,
    "days_since": functions.days_since,
    "days_since_text": _parse_days_since,
    "sql": _parse_sql_expression,
}


@dataclass(frozen=True)
class FittedStatistics:
    """The statistics fitted on a table that a recipe's rules use to build features."""

    medians: Mapping[str, float | None]
    modes: Mapping[str, str | None]
    flags: Sequence[str]
    vocabulary: Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Feature:
    """A numeric feature: the SQL ``value`` if the SQL predicate ``known`` is true, else ``fill``.

    A one-hot indicator also stores the SQL expression ``category`` that it compares to ``level``.
    """

    name: str
    value: str
    known: str | None = None
    fill: float | None = None
    scaled: bool = True
    category: str | None = None
    level: str | None = None

    @property
    def expression(self) -> str:
        if self.known is None:
            return self.value
        return f"if({self.known}, {self.value}, {sql.literal(self.fill)})"


@dataclass(frozen=True)
class Number:
    """A numeric feature, either cast directly or parsed by one of ``PARSERS`` with ``options``.

    Null, NaN and infinite values are treated as missing. They are imputed with ``fill`` (a number
    or ``"median"``), or left null if it is unset. ``fallback`` replaces the median when the column
    has no values.
    """

    column: str
    fill: float | Literal["median"] | None = None
    fallback: float | None = None
    parse: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    rename: str | None = None

    def __post_init__(self) -> None:
        if self.parse is not None and self.parse not in PARSERS:
            raise ValueError(
                f"unknown parser {self.parse!r}; choose from {', '.join(PARSERS)}"
            )
        if isinstance(self.fill, str) and self.fill != MEDIAN:
            raise ValueError(f"fill must be a number or {MEDIAN!r}, not {self.fill!r}")

    @property
    def name(self) -> str:
        return self.rename or self.column

    def parsed(self) -> dict[str, Column]:
        if self.parse is None:
            return {}
        value = PARSERS[self.parse](col(sql.name(self.column)), **self.options)
        return {parsed_column_name(self): value}

    def unfilled(self) -> Feature:
        if self.parse is None:
            value = f"try_cast({sql.name(self.column)} AS DOUBLE)"
            return Feature(self.name, value, known=f"abs({value}) < double('inf')")
        value = f"double({sql.name(parsed_column_name(self))})"
        return Feature(self.name, value, known=f"{value} IS NOT NULL")

    def features(self, stats: FittedStatistics) -> list[Feature]:
        fill = stats.medians[self.name] if self.fill == MEDIAN else self.fill
        return [replace(self.unfilled(), fill=self.fallback if fill is None else fill)]


@dataclass(frozen=True)
class Flag:
    """Encodes ``t``/``f`` as 1/0. Nulls are imputed with ``fill``: ``t``, ``f`` or ``"mode"``.

    A column is only treated as a flag if it contains exactly these two values after imputation.
    Any other column is dropped, or encoded as a constant 0 with ``otherwise="zero"``.
    """

    column: str
    fill: Literal["t", "f", "mode"] | None = None
    otherwise: Literal["drop", "zero"] = "drop"

    def __post_init__(self) -> None:
        if self.fill not in ("t", "f", MODE, None):
            raise ValueError(f"fill must be 't', 'f' or {MODE!r}, not {self.fill!r}")
        if self.otherwise not in ("drop", "zero"):
            raise ValueError(
                f"otherwise must be 'drop' or 'zero', not {self.otherwise!r}"
            )

    @property
    def name(self) -> str:
        return self.column

    def parsed(self) -> dict[str, Column]:
        return {}

    def fill_text(self, mode: str | None) -> str | None:
        return mode if self.fill == MODE else self.fill

    def features(self, stats: FittedStatistics) -> list[Feature]:
        if self.column not in stats.flags:
            return [Feature(self.name, "0D")] if self.otherwise == "zero" else []
        text = f"string({sql.name(self.column)})"
        value = f"CASE {text} WHEN 't' THEN 1D WHEN 'f' THEN 0D END"
        fill = {"t": 1.0, "f": 0.0}.get(self.fill_text(stats.modes[self.column]))
        return [Feature(self.name, value, f"{text} IS NOT NULL", fill)]


@dataclass(frozen=True)
class OneHot:
    """One ``<column>_<level>`` indicator per level. Null and unseen values encode as all zeros.

    ``max_levels`` overrides ``settings.MAX_LEVELS`` for this column.
    """

    column: str
    max_levels: int | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_"

    def parsed(self) -> dict[str, Column]:
        return {}

    def features(self, stats: FittedStatistics) -> list[Feature]:
        text = f"string({sql.name(self.column)})"
        return [
            Feature(
                self.name + level,
                f"if({text} = {sql.literal(level)}, 1D, 0D)",
                category=text,
                level=level,
            )
            for level in stats.vocabulary[self.name]
        ]


@dataclass(frozen=True)
class MultiHot:
    """One ``<prefix>_<token>`` indicator per selected token of a string-encoded list column.

    If ``tokens`` is unset, the vocabulary is the ``first`` N tokens encountered in key order.
    See :func:`~tabwright.functions.has_token` for the ``match`` options.
    """

    column: str
    prefix: str
    first: int = 3
    tokens: Sequence[str] | None = None
    match: TokenMatch = "element"
    scaled: bool = True

    def __post_init__(self) -> None:
        if self.match not in SEARCH_FUNCTIONS:
            raise ValueError(
                f"match must be 'element' or 'substring', not {self.match!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.prefix}_"

    def parsed(self) -> dict[str, Column]:
        return {
            parsed_column_name(self): to_searchable(
                col(sql.name(self.column)), self.match
            )
        }

    def features(self, stats: FittedStatistics) -> list[Feature]:
        search_fn = SEARCH_FUNCTIONS[self.match]
        parsed_col = sql.name(parsed_column_name(self))
        return [
            Feature(
                self.name + token,
                f"if({search_fn}({parsed_col}, {sql.literal(token)}), 1D, 0D)",
                scaled=self.scaled,
            )
            for token in (
                stats.vocabulary[self.name] if self.tokens is None else self.tokens
            )
        ]


Rule = Number | Flag | OneHot | MultiHot

_RULE_KINDS = {"number": Number, "flag": Flag, "one_hot": OneHot, "multi_hot": MultiHot}


def parsed_column_name(rule: Rule) -> str:
    """Return the name of the intermediate column that holds a rule's parsed input."""
    return f"_parsed_{rule.name}"


def rule_to_dict(rule: Rule) -> dict[str, Any]:
    """Serialise a rule to a JSON-compatible dict, with its kind under the ``rule`` key."""
    kind = next(name for name, cls in _RULE_KINDS.items() if isinstance(rule, cls))
    return {"rule": kind, **asdict(rule)}


def rule_from_dict(data: Mapping[str, Any]) -> Rule:
    """Deserialise a rule from the output of :func:`rule_to_dict`."""
    fields = dict(data)
    kind = fields.pop("rule", None)
    if kind not in _RULE_KINDS:
        raise ValueError(f"unknown rule {kind!r}; choose from {', '.join(_RULE_KINDS)}")
    return _RULE_KINDS[kind](**fields)
