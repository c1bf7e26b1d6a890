"""Reading headered CSV files: quoting, missing tokens and numbers."""

import csv
import os
import tempfile

from payscope import presets
from payscope.sources.csv_files import read_survey_csv


def test_round_trip_of_written_rows(spark):
    # Made-up survey rows with commas, quotes, missing tokens and an unparsable number.
    rows = [
        ["Data Scientist", "3.5", "B.Tech", "Pune", "Python, SQL", "1250000.0"],
        ['The "Best" Dev', "NaN", "#N/A", "NULL", "Go", "900000"],
        ["QA", "", "M.Tech", " Noida ", "", "12x"],
    ]
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "upload.csv"), "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(presets.UPLOAD_COLUMNS)
        w.writerows(rows)
    got = [tuple(r) for r in read_survey_csv(spark, folder).collect()]

    def expect(r):
        vals = [None if v in presets.CSV_MISSING_TOKENS else v for v in r]
        for i in (1, 5):
            try:
                vals[i] = None if vals[i] is None else float(vals[i])
            except ValueError:
                vals[i] = None
        return tuple(vals)

    assert sorted(got, key=repr) == sorted((expect(r) for r in rows), key=repr)
