"""Pure-Python reference implementation of cell type conversion."""

import re
from decimal import Decimal

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def _normalize_number(cell: str | None) -> str:
    text = (cell or "").strip(WHITE_SPACE)
    return (
        text
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else "0"
    )


def _is_digits(cell: str | None) -> bool:
    return bool(cell) and cell.isascii() and cell.isdigit()


def as_int(cell: str | None) -> int:
    if not 0.5 < abs(float(_normalize_number(cell))) < 1e20:
        return 0
    value = int(Decimal(_normalize_number(cell)))
    return value if -(2**63) <= value < 2**63 else 0


def as_money(cell: str | None) -> float:
    value = float(_normalize_number(cell))
    return round(value * 100) / 100 if abs(value) < 1e16 else 0.0


CONVERTERS = {
    "text": lambda cell: cell,
    "int": as_int,
    "money": as_money,
    "tax_id": lambda cell: cell.zfill(14) if _is_digits(cell) else cell,
    "barcode": lambda cell: (cell.lstrip("0") or "0") if _is_digits(cell) else cell,
}
