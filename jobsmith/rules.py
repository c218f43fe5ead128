"""Keyword lists and thresholds of the posting field rules.

The defaults reproduce the curated table's historical behaviour, quirks included
(for example, only the ``thỏa thuận`` spelling counts as negotiable).  A team that
wants different behaviour builds a new ``Rules`` with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class IndustryRule:
    """A posting gets ``label`` when its lowered title contains one of ``title_terms``
    or its lowered description contains one of ``description_terms``."""

    label: str
    title_terms: tuple[str, ...] = ()
    description_terms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Rules:
    # Vietnamese word for "million" (VND); marks a salary amount in millions.
    salary_unit: str = "triệu"
    # Lowered salary texts containing one of these are negotiable.
    negotiable_terms: tuple[str, ...] = ("thỏa thuận", "thoa thuan")
    # Lowered location texts containing one of these are in a major city.
    major_cities: tuple[str, ...] = ("hồ chí minh", "hà nội", "đà nẵng")
    # Vietnamese word for "year", following the years of experience.
    year_word: str = "năm"
    # Lowered experience texts containing this mean "no experience required".
    no_experience_terms: tuple[str, ...] = ("không yêu cầu",)
    # Upper-case company marker; the name runs to the end of its line.
    company_marker: str = "CÔNG TY"
    # Suffix of a head count ("employees").
    headcount_word: str = "nhân viên"
    # Lowered description terms that ask for English.
    english_terms: tuple[str, ...] = ("tiếng anh", "english")
    # Lowered description terms that offer remote work.
    remote_terms: tuple[str, ...] = ("remote", "làm việc tại nhà", "online")
    # Ordered industry rules; the first that matches wins.
    industries: tuple[IndustryRule, ...] = field(
        default_factory=lambda: (
            IndustryRule("Logistics", ("logistics",), ("logistics",)),
            IndustryRule("Sales", ("telesales", "sales")),
            IndustryRule("Business Development", ("kinh doanh",)),
        )
    )
    default_industry: str = "Other"
    # Salary bands, in millions: a bound at or above ``high_from`` is High, etc.
    high_from: int = 20
    medium_from: int = 10
    # Experience levels: 0 years, up to ``junior_max``, up to ``mid_max``, the rest.
    junior_max: int = 2
    mid_max: int = 5


DEFAULT_RULES = Rules()

# Both Vietnamese spellings of "negotiable" plus the unaccented form.
NEGOTIABLE_FIXED = Rules(negotiable_terms=("thỏa thuận", "thoả thuận", "thoa thuan"))
