import pytest

from tests.support.results import evaluate
from tillhouse.functions.text import first_word, folded, normalized, trimmed


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (trimmed, "\t\r\n Lácteos \v\f", "Lácteos"),
        (trimmed, "\u00a0Lácteos", "\u00a0Lácteos"),
        (folded, "ÑANDÚ Güemes", "nandu guemes"),
        (folded, "Parana\u0301 Ça", "parana ça"),
        (normalized, "  San   MARTÍN\t", "san martin"),
        (first_word, "  uno\tdos tres", "uno\tdos"),
        (first_word, "   ", None),
        (normalized, None, None),
    ],
)
def test_text_transformations(spark, function, text, expected):
    assert evaluate(spark, function("text"), "text string", [(text,)]) == [expected]
