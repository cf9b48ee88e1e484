"""Well-formedness check and property extraction for XML config files.

Spark has no per-row XML well-formedness test, so this is a small
Arrow-batched pandas UDF around the standard library's expat parser
(which never fetches external entities).  It returns one struct per text;
everything around it (selection, explode, grouping) stays in Spark.
"""

from __future__ import annotations

import re
from xml.parsers import expat

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_WS = " \t\r\n"
#: The end tag of the root: only white space, comments and instructions follow.
ROOT_END = re.compile(r"</[^<>]*>(?:\s|<!--(?:(?!-->).)*-->|<\?(?:(?!\?>).)*\?>)*\Z", re.DOTALL)

PROPS_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("props", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])


class _Properties:
    """Collects the name and value of each ``property`` below the root while a document is parsed."""

    def __init__(self):
        self.depth, self.found, self.field = 0, [], None

    def start(self, tag: str, attributes: dict) -> None:
        self.depth += 1
        local = tag.rsplit(":", 1)[-1]
        if self.depth == 2:
            self.inside = local == "property"
            if self.inside:
                self.found.append({"name": None, "value": None})
        elif self.depth == 3 and self.inside and self.found[-1].get(local, "") is None:
            self.field = local
            self.found[-1][local] = ""

    def text(self, data: str) -> None:
        if self.field:
            self.found[-1][self.field] += data

    def end(self, tag: str) -> None:
        if self.depth == 3 and self.field:
            self.found[-1][self.field] = self.found[-1][self.field].strip(XML_WS)
            self.field = None
        self.depth -= 1


def _properties(text: str) -> list | None:
    """The properties of a well-formed document, else None."""
    reader, properties = expat.ParserCreate("UTF-8"), _Properties()
    reader.StartElementHandler, reader.EndElementHandler = properties.start, properties.end
    reader.CharacterDataHandler = properties.text
    try:
        reader.Parse(text.encode("utf-8"), True)
    except expat.ExpatError:
        return None
    return properties.found


def inspect_xml(text):
    """(reason, properties) for one text: reason is None when well-formed.

    The text is already decoded, so an encoding it declares does not matter.
    External entities are skipped, and prefixes need no declaration.  A
    malformed text still has properties if all it lacks is the end of its last
    one, as in files made from templates that leave it open.
    """
    if text is None:
        return {"reason": "null", "props": None}
    if text == "":
        return {"reason": "empty", "props": None}
    found = _properties(text)
    if found is not None:
        return {"reason": None, "props": found}
    end = ROOT_END.search(text)
    closed = end and _properties(f"{text[:end.start()]}</property>{text[end.start():]}")
    return {"reason": "malformed", "props": closed}


@F.pandas_udf(PROPS_TYPE)
def xml_properties(texts: pd.Series) -> pd.DataFrame:
    rows = [inspect_xml(t) for t in texts]
    return pd.DataFrame({"reason": [r["reason"] for r in rows],
                         "props": [r["props"] for r in rows]})
