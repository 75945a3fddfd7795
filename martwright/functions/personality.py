"""Extraction and attribute lookup for four-letter personality types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, try_element_at

from martwright.functions.json_text import typed_literal

# The dominant and the auxiliary cognitive function of each type.
COGNITIVE_FUNCTIONS = {
    "INFJ": ("Ni", "Fe"),
    "INTJ": ("Ni", "Te"),
    "ENFJ": ("Fe", "Ni"),
    "ENTJ": ("Te", "Ni"),
    "INFP": ("Fi", "Ne"),
    "INTP": ("Ti", "Ne"),
    "ENFP": ("Ne", "Fi"),
    "ENTP": ("Ne", "Ti"),
    "ISFJ": ("Si", "Fe"),
    "ISTJ": ("Si", "Te"),
    "ESFJ": ("Fe", "Si"),
    "ESTJ": ("Te", "Si"),
    "ISFP": ("Fi", "Se"),
    "ISTP": ("Ti", "Se"),
    "ESFP": ("Se", "Fi"),
    "ESTP": ("Se", "Ti"),
}

# The archetype name of each cognitive function.
ARCHETYPES = {
    "Ni": "Seer",
    "Ne": "Explorer",
    "Si": "Stalwart",
    "Se": "Tactician",
    "Ti": "Sage",
    "Te": "Commander",
    "Fi": "Lover",
    "Fe": "Caregiver",
}


def _build_type_attributes(type_code: str) -> dict[str, str]:
    dominant, auxiliary = COGNITIVE_FUNCTIONS[type_code]
    judging, perceiving = (
        (dominant, auxiliary) if dominant[0] in "FT" else (auxiliary, dominant)
    )
    return {
        "dominant_function": dominant,
        "auxiliary_function": auxiliary,
        "dominant_name": ARCHETYPES[dominant],
        "auxiliary_name": ARCHETYPES[auxiliary],
        "type_pair": f"{ARCHETYPES[dominant]}-{ARCHETYPES[auxiliary]}",
        "temperament": type_code[1]
        + (type_code[3] if type_code[1] == "S" else type_code[2]),
        "judging_function": judging,
        "perceiving_function": perceiving,
        "judging_name": ARCHETYPES[judging],
        "perceiving_name": ARCHETYPES[perceiving],
    }


def type_attributes(personality_type: Column | str) -> Column:
    """Return a struct of the type's cognitive functions, archetype names and temperament; null if unknown."""
    attributes_by_type = {
        type_code: _build_type_attributes(type_code)
        for type_code in COGNITIVE_FUNCTIONS
    }
    fields = ", ".join(f"{name}: string" for name in attributes_by_type["INFJ"])
    return try_element_at(
        typed_literal(attributes_by_type, f"map<string, struct<{fields}>>"),
        personality_type,
    )


def product_type(product_name: Column | str) -> Column:
    """Extract the personality type from a product name: the first standalone run of four uppercase letters.

    The pattern uses explicit lookarounds because Java's word boundary also treats accented letters
    as part of a word.
    """
    return regexp_substr(product_name, lit("(?<![0-9A-Za-z_])[A-Z]{4}(?![0-9A-Za-z_])"))
