"""Trial design parameters: waves, published seed and pricing rule."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

PILOT = "phase1"
FLAT = "phase2"
LINKED = "phase3"

# The two priced waves: one uses a single-sheet (flat) roster, the other two linked sheets.
WAVES = (FLAT, LINKED)
PHASES = (PILOT, *WAVES)

# The published seed, the pilot strata eligible for treatment, and the labels of the two trial arms.
SEED = 4982392
PILOT_STRATA = ("A", "B")
TREATMENT = "Treatment"
CONTROL = "Control"

HOURS_PER_DAY = 24


@dataclass(frozen=True)
class PricingRule:
    """Target headway parameters and vehicle seat capacity.

    The target is the mean headway divided by ``divisor``, rounded to a multiple of ``step`` minutes.
    """

    divisor: float = 2.0
    step: int = 5
    capacity: int = 14

    def __post_init__(self) -> None:
        if min(self.divisor, self.step, self.capacity) <= 0:
            raise ValueError(f"divisor, step and capacity must be positive: {self}")


TRIAL_RULE = PricingRule()

# For each layout, maps roster workbook sheet names to input table names.
ROSTER_SHEETS = {
    FLAT: {"route roster_v2": "route_roster"},
    LINKED: {"stage roster": "stage_roster", "phase 3 route list": "route_list"},
}


@dataclass(frozen=True)
class Wave:
    """Configuration for one trial wave.

    ``name`` sets the wave's directory and is an input to its random draws. ``layout`` (``FLAT`` or ``LINKED``) selects
    its processing rules. ``filed_under`` is the phase label on its statistics and workbooks, and defaults to ``name``.
    ``sheets`` maps roster sheet names to table names, and defaults to the layout's standard sheets. With ``mergers``, a
    linked wave prices routes by the ``route_code_2`` and ``route_name_2`` of its route sheet, as flat waves always do.
    """

    name: str
    layout: str
    filed_under: str | None = None
    sheets: Mapping[str, str] | None = None
    mergers: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w .-]*", self.name) or self.name in (
            "reports",
            "streams",
            "tables",
        ):
            raise ValueError(f"{self.name!r} cannot name a wave's folder")
        if self.layout not in WAVES:
            raise ValueError(f"The layout must be one of {WAVES}, not {self.layout!r}")
        if sorted(self.roster_sheets.values()) != sorted(
            ROSTER_SHEETS[self.layout].values()
        ):
            raise ValueError(
                f"Name one sheet for each of {', '.join(ROSTER_SHEETS[self.layout].values())}"
            )

    @property
    def source_phase(self) -> str:
        """The ``phase`` value of this wave's rows in the input tables."""
        return self.filed_under or self.name

    @property
    def roster_sheets(self) -> Mapping[str, str]:
        """The mapping from this wave's roster sheet names to table names."""
        return self.sheets or ROSTER_SHEETS[self.layout]


TRIAL_WAVES = tuple(Wave(phase, phase) for phase in WAVES)
