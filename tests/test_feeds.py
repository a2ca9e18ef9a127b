"""Check the redelivery and model call reports against a pure-Python reference implementation."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

from logscope.queries import analysis
from tests import plain
from tests.builders import read_table
from tests.compare import assert_same_rows


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def test_model_call_report_matches_reference(spark, snapshot):
    responses_by_hour = defaultdict(list)
    expected = []
    for row in read_table(snapshot, "model_responses"):
        responses_by_hour[truncate_to_hour(row["responded_at"])].append(row["answer"])
    for hour, responses in responses_by_hour.items():
        valid_responses = list(filter(None, map(plain.parse_answer, responses)))
        confidences = [
            fields["confidence"]
            for fields in valid_responses
            if 0 <= fields["confidence"] <= 1
        ]
        expected.append(
            {
                "hour": hour,
                "calls": len(responses),
                "failed": responses.count(None),
                "unusable": len(responses)
                - responses.count(None)
                - len(valid_responses),
                "usable": len(valid_responses),
                "without_summary": sum(
                    not fields["summary"] for fields in valid_responses
                ),
                "bad_confidence": len(valid_responses) - len(confidences),
                "avg_confidence": fmean(confidences) if confidences else None,
            }
        )
    assert_same_rows(analysis.model_call_report(spark, snapshot), expected)
