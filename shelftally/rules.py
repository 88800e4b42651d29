"""The programme's business rules, configurable per manufacturer."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Rules for store enrolment, segment-to-KPI mapping and buyer activation.

    Attributes:
        enrolment: pairs of a business unit (BU) and the registry flag that enrols a store in it.
        weighted_segment: the ``tipo`` of stores included in the weighted KPIs.
        numeric_segment: the ``tipo`` of stores included in the numeric KPIs.
        wholesale_segment: the ``tipo`` of stores included in revenue only.
        weighted_unit: the grain of the weighted KPIs, ``chain_id`` (chains) or ``cnpj`` (stores).
        numeric_months: length of the rolling window for the numeric KPIs, in months.
        minimum_applies: whether activation requires the BU's minimum, or just any positive total.
        min_units: minimum units of an item that a buyer must purchase to activate it.
        store_classes: the store size classes, in dashboard display order.
    """

    enrolment: tuple[tuple[str, str], ...] = (
        ("HC", "hc"),
        ("FR", "fr"),
        ("BW", "bpc"),
        ("PC", "bpc"),
    )
    weighted_segment: str = "PONDERADA"
    numeric_segment: str = "NUMERICA"
    wholesale_segment: str = "ATACADO"
    weighted_unit: str = "chain_id"
    numeric_months: int = 2
    minimum_applies: bool = True
    min_units: int = 3
    store_classes: tuple[str, ...] = ("A", "B", "C", "D", "E")

    def __post_init__(self) -> None:
        if self.weighted_unit not in ("chain_id", "cnpj"):
            raise ValueError("weighted_unit must be 'chain_id' or 'cnpj'")
        if self.numeric_months < 1:
            raise ValueError("numeric_months must be at least 1")

    @property
    def business_units(self) -> tuple[str, ...]:
        """The BUs that the KPIs are reported for."""
        return tuple(bu for bu, _ in self.enrolment)


STANDARD_RULES = Rules()
