"""Literal lookups used in reports: state names and category label overrides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 Brazilian state codes and their names without accents, in code order.
STATE_NAMES: dict[str, str] = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapa",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Para",
    "PB": "Paraiba",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "PR": "Parana",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondonia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "Sao Paulo",
    "TO": "Tocantins",
}

VALID_STATE_CODES: tuple[str, ...] = tuple(STATE_NAMES)

# Label shown for a state value that is not one of the codes above.
UNKNOWN_STATE = "CHK"

# English labels for category keys that the lookup table lacks.
CATEGORY_LABEL_OVERRIDES: dict[str, str] = {
    "portateis_cozinha_e_preparadores_de_alimentos": "kitchen portals and food preparators",
    "pc_gamer": "pc_gamer",
}


def _map(mapping: dict[str, str]) -> Column:
    """A map literal built from two array literals (folded to one constant)."""
    return F.map_from_arrays(F.lit(list(mapping.keys())), F.lit(list(mapping.values())))


def state_name(code: str | Column, default: str = UNKNOWN_STATE) -> Column:
    """Name of the state whose code equals ``code`` exactly, else ``default`` (null too)."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_map(STATE_NAMES), code), F.lit(default))


def category_label(key: str | Column, english: str | Column) -> Column:
    """The English label, replaced by the override for keys the lookup lacks."""
    key = F.col(key) if isinstance(key, str) else key
    english = F.col(english) if isinstance(english, str) else english
    return F.coalesce(F.try_element_at(_map(CATEGORY_LABEL_OVERRIDES), key), english)
