"""Column functions against plain Python definitions of the same rules, on generated text."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rebatewise.functions.keys import digit_key, guid_key, text_key
from rebatewise.functions.numbers import is_number, is_zero_number

# Characters that receipts and identifiers mix: digits, signs, points, exponent letters,
# separators, spaces, tabs, currency, accents and full-width digits.
ALPHABET = "0123456789+-.eE ,$\tAbz/Ä０１é-_"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=60)

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(v):
    return v is not None and PLAIN.fullmatch(v.strip(" ")) is not None


def py_zero(v):
    if not py_number(v):
        return False
    try:
        return Decimal(v.strip(" ")) == 0
    except InvalidOperation:
        return False


def py_text_key(v):
    return None if v is None else re.sub(r"[^a-z0-9]", "", v.strip(" ").lower())


def py_digit_key(v):
    return re.sub(r"[^0-9]", "", "" if v is None else v.strip(" "))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_functions_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(is_number("v"), is_zero_number("v"), text_key("v"), digit_key("v"), guid_key("v")).collect()
    expected = [
        (py_number(v), py_zero(v), py_text_key(v), py_digit_key(v), None if v is None else v.strip(" ").lower())
        for v in values
    ]
    assert [tuple(r) for r in got] == expected
