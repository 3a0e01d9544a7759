from cellwise.functions.places import csv_field_count, normalized_place


def test_long_quoted_field_is_one_field(spark):
    # made-up line with a field far longer than any stack
    line = 'a,"' + "x,\"\"y" * 20_000 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(csv_field_count("line")).first()[0] == 3


def test_lower_case_maps_letter_for_letter(spark):
    text = spark.createDataFrame([("\u0130ZM\u0130R  \u039f\u0394\u039f\u03a3",)], "t string")
    assert text.select(normalized_place("t")).first()[0] == "izmir \u03bf\u03b4\u03bf\u03c3"
