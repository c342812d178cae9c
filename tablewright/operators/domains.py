"""Allowed values for model features: validate rows against them and enumerate all their combinations."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.text import sql_string_literal


@dataclass(frozen=True)
class Domain:
    """Allowed integer values, as a stepped range or an explicit list. Nulls are filled with ``default``, if set."""

    allowed: range | tuple[int, ...]
    default: int | None = None

    def rules(self, column: str) -> dict[str, str]:
        """Return the SQL predicates a value must satisfy, in evaluation order, keyed by violation name."""
        quoted_col, allowed = f"`{column}`", self.allowed
        if isinstance(allowed, range):
            constraints = {
                "range": f"{quoted_col} BETWEEN {allowed[0]} AND {allowed[-1]}",
                "step": f"pmod({quoted_col}, {allowed.step}) = {allowed[0] % allowed.step}",
            }
        else:
            constraints = {"list": f"{quoted_col} IN ({', '.join(map(str, allowed))})"}
        return {"missing": f"{quoted_col} IS NOT NULL", **constraints}

    def value_at(self, index: str) -> str:
        """Return a SQL expression for the allowed value at the zero-based ``index``."""
        if isinstance(self.allowed, range):
            return f"{self.allowed[0]} + {self.allowed.step} * {index}"
        return f"array({', '.join(map(str, self.allowed))})[{index}]"


Domains = Mapping[str, Domain]


def with_defaults(df: DataFrame, domains: Domains) -> DataFrame:
    """Fill nulls in the columns whose domain has a default."""
    defaults = {
        name: domain.default
        for name, domain in domains.items()
        if domain.default is not None
    }
    return df.fillna(defaults) if defaults else df


def in_domain(domains: Domains) -> str:
    """Return a SQL predicate that all values are non-null and allowed. It is never null and supports pushdown."""
    return " AND ".join(
        rule for name, domain in domains.items() for rule in domain.rules(name).values()
    )


def with_violations(df: DataFrame, domains: Domains) -> DataFrame:
    """Apply the defaults and add ``violations``, an array of ``feature, given_value, violation`` structs."""

    def build_check_sql(name: str, domain: Domain) -> str:
        cases = " ".join(
            f"WHEN NOT ({rule}) THEN '{violation}'"
            for violation, rule in domain.rules(name).items()
        )
        return f"struct({sql_string_literal(name)} AS feature, `{name}` AS given_value, CASE {cases} END AS violation)"

    checks = ", ".join(build_check_sql(*item) for item in domains.items())
    violations = f"filter(array({checks}), c -> c.violation IS NOT NULL) AS violations"
    return with_defaults(df, domains).selectExpr("*", violations)


def split_by_validity(df: DataFrame, domains: Domains) -> tuple[DataFrame, DataFrame]:
    """Apply the defaults, then split into valid rows ready for scoring and invalid rows with their ``violations``."""
    filled_df = with_defaults(df, domains)
    is_valid = in_domain(domains)
    return filled_df.filter(is_valid), with_violations(
        filled_df.filter(f"NOT ({is_valid})"), domains
    )


def grid_size(domains: Domains) -> int:
    """Return the number of allowed value combinations."""
    return math.prod(len(domain.allowed) for domain in domains.values())


def build_scenario_grid(spark: SparkSession, domains: Domains) -> DataFrame:
    """Build the Cartesian product of all domains. Each row is decoded from its ID, avoiding joins and shuffles."""
    columns, stride = [], grid_size(domains)
    for name, domain in domains.items():
        stride //= len(domain.allowed)
        columns.append(
            f"{domain.value_at(f'int(id div {stride} % {len(domain.allowed)})')} AS `{name}`"
        )
    return spark.range(grid_size(domains)).selectExpr(*columns)
