"""Audit images are parsed strictly. The malformed JSON is synthetic test data."""

from datetime import date

from shiftledger.functions.images import ORDER_IMAGE_FORMAT


def test_malformed_images_and_fields_parse_to_null(spark):
    cases = {
        '{"OrderId":2}],"x":[1': None,
        '{"OrderId":2},1],"objects":[{"OrderId":3}': None,
        '{"OrderId":2,"EndDate":"2025-1-1 x","Notes":{"a":1}}': (2, None, None),
        '{"EndDate":"2025-01-02","Notes":[1]}': (None, date(2025, 1, 2), None),
        '{"Notes":"[1]"}': (None, None, "[1]"),
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = ORDER_IMAGE_FORMAT.parse(
        json_df, "text", "image", ["order_id", "end_date", "notes"]
    )
    assert dict(parsed_df.collect()) == cases
