"""Key-value items: a statement as a map of attributes, each tagged as a string or number.

An item looks like ``{"country": {"S": "India"}, "loans_held": {"N": "0.0"}}``. Key-value stores
accept neither empty nor infinite numbers, so such attributes are omitted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StringType

from loanlake.functions.parsing import finite_number
from loanlake.schema import CLEANED_SCHEMA

ITEM_TYPE = MapType(StringType(), MapType(StringType(), StringType()))

ATTRIBUTE_TYPES = {
    field.name: "N" if isinstance(field.dataType, NumericType) else "S"
    for field in CLEANED_SCHEMA
}

_ATTRIBUTE_STRUCTS_SQL = ", ".join(
    f"struct('{name}' AS name, '{tag}' AS tag)" for name, tag in ATTRIBUTE_TYPES.items()
)
_ATTRIBUTE_ARRAY_SQL = f"array({_ATTRIBUTE_STRUCTS_SQL})"


def item_from_fields(fields_col: str = "fields") -> Column:
    """Build an item from a string array in export column order, without reformatting values."""
    return F.expr(f"""map_from_entries(filter(
            zip_with({_ATTRIBUTE_ARRAY_SQL}, {fields_col}, (slot, text) ->
                CASE WHEN text != '' AND (slot.tag = 'S' OR {finite_number("text")} IS NOT NULL)
                     THEN struct(slot.name, map(slot.tag, text)) END),
            attribute -> attribute IS NOT NULL))""")


def fields_from_item(item_col: str = "item") -> Column:
    """Convert an item to a string array in export column order. Missing attributes become null."""
    return F.expr(
        f"transform({_ATTRIBUTE_ARRAY_SQL}, slot -> {item_col}[slot.name][slot.tag])"
    )
