"""Reading a trajectory CSV binds columns by header name and keeps every value."""

import math

from linkflow.sources.trajectories import read_trajectories

# A CSV made up for the test: blank index header, shuffled columns, a quoted
# name with a comma, non-ASCII text, padding spaces, empty cells and NaN.
CSV = (
    ',v,name,t,link,dn,x,orig,s,dest\n'
    '0,12.5,1000001,7470.0,n0101-n0102,5,1.5,n0101,-1.0,n0202\n'
    '1,NaN,"Zoë, the bus",2.5, n1212-n1213 ,10,,n0101,3.25,n0303\n'
    '2,,ünïcode,5,N1212-N1213,,0.0,,NaN,\n'
    '3,0.0,1000001,7470.0,n0101-n0102,5,1.5,n0101,-1.0,n0202\n'
    '3,0.0,1000001,7470.0,n0101-n0102,5,1.5,n0101,-1.0,n0202\n'
)


def test_reads_by_header_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(CSV, encoding="utf-8")
    df = read_trajectories(spark, str(path))
    assert df.columns == ["name", "dn", "orig", "dest", "t", "link", "x", "s", "v"]
    rows = [r.asDict() for r in df.collect()]
    assert len(rows) == 5
    first, second, third = rows[0], rows[1], rows[2]
    assert first == {
        "name": "1000001", "dn": 5, "orig": "n0101", "dest": "n0202", "t": 7470.0,
        "link": "n0101-n0102", "x": 1.5, "s": -1.0, "v": 12.5,
    }
    assert second["name"] == "Zoë, the bus" and second["link"] == " n1212-n1213 "
    assert math.isnan(second["v"]) and second["x"] is None and second["t"] == 2.5
    assert third["v"] is None and third["dn"] is None and third["orig"] is None
    assert third["link"] == "N1212-N1213" and math.isnan(third["s"]) and third["name"] == "ünïcode"
    assert rows[3] == rows[4]
