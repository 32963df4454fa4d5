"""Classification rules and label presets for discovery actions and funnel stages.

The rule values (event names, page patterns, labels) are plain data so that a
shop with other page titles or event names can pass its own rules. Every
operator identifies a rule by its position (1-based), never by its label, so
the two label presets always produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Shard range the attribution scripts were written for, as yyyyMMdd suffixes.
DEFAULT_START = "20201101"
DEFAULT_END = "20210131"

# Page patterns: a listing-page landing has this text in its lower-cased title,
# a product-page landing has this path segment in its lower-cased URL.
LISTING_TITLE_TEXT = "google merchandise store"
PRODUCT_URL_TEXT = "google+redesign"

# Event names that carry discovery actions.
SESSION_START = "session_start"
SELECT_PROMOTION = "select_promotion"
VIEW_SEARCH_RESULTS = "view_search_results"

# Event names of the six funnel stages, in funnel order.
FUNNEL_EVENTS = (
    ("view_item_list", "view_promotion"),
    ("select_item",),
    ("view_item",),
    ("add_to_wishlist",),
    ("add_to_cart",),
    ("purchase",),
)


@dataclass(frozen=True)
class LabelSet:
    """Output labels for the four discovery rules, the fallback and the six stages."""

    name: str
    discovery: tuple[str, str, str, str]
    fallback: str
    stages: tuple[str, str, str, str, str, str]


# Labels of the journey table: discovery rules in rule order, then the
# fallback for unattributed rows, then the six funnel stages in funnel order.
JOURNEY_LABELS = LabelSet(
    name="journey",
    discovery=("landPLP", "landPDP", "clicked_promotion", "search"),
    fallback="navigation",
    stages=("1.impression", "2.click", "3.pdpView", "4.atw", "5.atb", "6.purchase"),
)

# Labels of the Sankey table, in the same orders.
SANKEY_LABELS = LabelSet(
    name="sankey",
    discovery=("Landed on PLP", "Landed on PDP", "Clicked promotion", "Search"),
    fallback="Navigation",
    stages=("impression", "click", "pdpView", "atw", "atb", "purchase"),
)

LABEL_SETS = {JOURNEY_LABELS.name: JOURNEY_LABELS, SANKEY_LABELS.name: SANKEY_LABELS}


def label_set(labels: LabelSet | str) -> LabelSet:
    """Resolve a preset name ('journey' or 'sankey') or pass a LabelSet through."""
    if isinstance(labels, LabelSet):
        return labels
    try:
        return LABEL_SETS[labels]
    except KeyError:
        raise ValueError(f"unknown label set {labels!r}; use one of {sorted(LABEL_SETS)}") from None


@dataclass(frozen=True)
class Rules:
    """Which events count as discovery actions and funnel stages."""

    listing_title_text: str = LISTING_TITLE_TEXT
    product_url_text: str = PRODUCT_URL_TEXT
    session_start: str = SESSION_START
    select_promotion: str = SELECT_PROMOTION
    view_search_results: str = VIEW_SEARCH_RESULTS
    funnel_events: tuple[tuple[str, ...], ...] = field(default=FUNNEL_EVENTS)

    @property
    def discovery_event_names(self) -> list[str]:
        return [self.session_start, self.select_promotion, self.view_search_results]

    @property
    def funnel_event_names(self) -> list[str]:
        return [name for names in self.funnel_events for name in names]


DEFAULT_RULES = Rules()
