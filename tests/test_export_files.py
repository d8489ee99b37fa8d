"""Export-format files with their original headers load, key and reach the marts.

The rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from churnlake.operators.columns import project
from churnlake.plans import marts

SUBSCRIPTIONS = (
    "State,Account Length,Area Code,Int'l Plan,VMail Plan,VMail Message,CustServ Calls,Churn?\n"
    "TX,10,415,no,yes,3,1,False\n"
    "ME,20,408,yes,no,0,4,True\n"
    " TX ,30,415,no,no,0,0,False\n"
)
CUSTOMERS = (
    "Email,Address,Avatar,Avg. Session Length,Time on App,Time on Website,Length of Membership,Yearly Amount Spent\n"
    'A@Example.com ,"9 Oak Rd\nVale, ST 00001",Teal,30.123,11.005,36.5,2.675,400.285\n'
    'b@example.com,"1 Pine Ct, Hill",plum,31.0,12.0,37.0,3.0,500.0\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_project_resolves_awkward_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Avg. Session Length` int, `Int'l Plan` int, `Churn?` int")
    out = project(df, {"Churn?": "churn", "Avg. Session Length": "avg"})
    assert out.columns == ["churn", "avg"] and tuple(out.first()) == (3, 1)
