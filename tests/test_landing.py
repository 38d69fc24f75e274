"""Landing line parsing on made-up lines covering the dirty cases."""

from starline.schema import CSV_HEADER

GOOD = 'BR1,DLR1,Alp-M1,900,3,DT001,4,3,2021,North,"Hill, Dale ""Autos""",Alpha'

# Made-up landing lines: header variants, blank lines, a quoted comma and
# doubled quotes, empty fields, wrong field counts, an unclosed quote and
# numbers that are not plain integers or do not fit their type.
LINES = [
    (1, "\ufeff" + CSV_HEADER + "\r"),
    (2, GOOD + "\r"),
    (3, ""),
    (4, "\r"),
    (5, CSV_HEADER),
    (6, ",DLR2,,-5,,DT002,,,,,,\r"),
    (7, "BR1,DLR1,Alp-M1,900,3,DT001,4,3,2021,North,Hill,Alpha,extra"),
    (8, "BR1,DLR1,Alp-M1,900,3,DT001,4,3,2021,North,Alpha"),
    (9, 'BR1,DLR1,Alp-M1,900,3,DT001,4,3,2021,North,"Hill, Dale,Alpha'),
    (10, "BR1,DLR1,Alp-M1,12 300,3,DT001,4,3,2021,North,Hill,Alpha"),
    (11, "BR1,DLR1,Alp-M1,$4500,3,DT001,4,3,2021,North,Hill,Alpha"),
    (12, "BR1,DLR1,Alp-M1,1.2e5,3,DT001,4,3,2021,North,Hill,Alpha"),
    (13, "BR1,DLR1,Alp-M1,900,3,DT001,4,3,99999999999,North,Hill,Alpha"),
    (14, "BR1,DLR1,Alp-M1,900,+3,DT001,4,3,2021,North,Hill,Alpha"),
    (15, "BR1,DLR1,Alp-M1,900,3,DT001,4,3,2021, North ,Hill,ALPHA\r\r"),
]


def test_csv_files_land_as_bronze(spark, tmp_root):
    from starline.sources.tables import ingest_csv

    # A made-up CSV batch with CRLF line ends, a quoted comma and a short line.
    text = (CSV_HEADER + "\r\n" + GOOD + "\r\n"
            + "BR2,DLR2,BETAM7,700,1,DT002,7,3,2021,South,Coast,Beta\r\n"
            + "BR3,DLR3,Gam-X,5,1,DT003\r\n")
    src = f"{tmp_root}/incoming"
    import os
    os.makedirs(src)
    with open(f"{src}/batch.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    landed = ingest_csv(spark, src, f"{tmp_root}/bronze", 7, f"{tmp_root}/quarantine")
    rows = {r["Branch_ID"]: r for r in landed.collect()}
    assert set(rows) == {"BR1", "BR2"}
    assert rows["BR1"]["DealerName"] == 'Hill, Dale "Autos"' and rows["BR1"]["batch_id"] == 7
    assert spark.read.parquet(f"{tmp_root}/quarantine").count() == 1
