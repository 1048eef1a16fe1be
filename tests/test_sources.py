"""Staged-file scans: multi-line quoted CSV split over numbered parts."""

from __future__ import annotations

import os
import tempfile


def test_staged_csv_parts_read_in_parallel_with_line_breaks(spark):
    from quarry.plans.trending import staged_trending_rows

    folder = tempfile.mkdtemp(prefix="staged-")
    header = "video_id,title,publishedat,channelid,channeltitle,categoryid,trending_date,view_count,likes,dislikes,comment_count,comments_disabled\n"
    parts = {
        "US_trending_data-00001.csv": ['a1,"two\nlines",2020-08-11T19:20:14Z,c1,Chan,10,2020-08-12,5,1,0,1,False\n'],
        "US_trending_data-00002.csv": ['a2,"say ""hi""",2020-08-11T19:20:14Z,c2,\\N,22,2020-08-12,7,2,0,0,True\n'],
        "GB_trending_data.csv": ["b1,plain,2020-08-11T19:20:14Z,c3,Other,24,2020-08-13,NULL,3,0,0,False\n"],
        "notes.csv": ["not,a,trending,file\n"],
    }
    for name, lines in parts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header + "".join(lines))
    df = staged_trending_rows(spark, folder)
    assert df.rdd.getNumPartitions() >= 2
    got = {r["video_id"]: (r["country"], r["title"], r["channeltitle"], r["view_count"]) for r in df.collect()}
    assert got == {
        "a1": ("US", "two\nlines", "Chan", 5),
        "a2": ("US", 'say "hi"', None, 7),
        "b1": ("GB", "plain", "Other", None),
    }
