"""Registry records made up for the tests; no such studies, sites or sponsors exist."""

import datetime as dt
import json


def api(nct_id="NCT90000017", title="Light therapy for shift workers", results=False, **modules):
    """A nested record; a keyword replaces the module of that name."""
    record = {
        "identificationModule": {"nctId": nct_id, "briefTitle": title},
        "statusModule": {
            "overallStatus": "RECRUITING",
            "startDateStruct": {"date": "2031-09-12"},
            "completionDateStruct": {"date": "2033-02"},
        },
        "designModule": {"phases": ["PHASE2"], "studyType": "INTERVENTIONAL",
                         "enrollmentInfo": {"type": "ESTIMATED", "count": 84}},
        "conditionsModule": {"conditions": ["sleep loss", "Sleep Loss", "fatigue"]},
        "sponsorCollaboratorsModule": {"leadSponsor": {"name": "Harbour Sleep Lab", "class": "OTHER"}},
        "contactsLocationsModule": {"locations": [{"facility": "Pier Ward", "city": "Bergen", "country": "norway"}]},
        "outcomesModule": {"secondaryOutcomes": [{"measure": "Hours slept", "timeFrame": "6 weeks"}]},
        "eligibilityModule": {"sex": "FEMALE", "minimumAge": "30 Months", "healthyVolunteers": True},
    }
    return {"protocolSection": record | modules, "hasResults": results}


def flat(**cells):
    """A record as CSV exports and partner rows hold it; a keyword replaces a cell."""
    return {
        "nct_number": "NCT90000024",
        "title": "Seaweed broth after surgery",
        "phases": "Phase 1|Phase 2",
        "status": "Enrolling by invitation",
        "study_type": "Interventional",
        "enrollment": "36.0",
        "start_date": "October 3, 2030",
        "completion_date": "June 20, 2031",
        "conditions": "Appetite, Low|wound healing",
        "interventions": "Dietary Supplement: Kelp|Plain water",
        "locations": "Ward 9, Porto, Norte, Portugal",
        "sponsor_collaborators": "Tide Foundation|Quay Hospital",
        "gender": "Male",
        "age": "21 Years to 40 Years",
    } | cells


def staged_frame(spark, payloads, run_id=1, start_seq=1, requested_at=dt.datetime(2026, 1, 1)):
    """Staged rows holding the given payloads; a text payload is taken as it is."""
    texts = [p if isinstance(p, str) else json.dumps(p) for p in payloads]
    rows = [(run_id, seq, requested_at, text) for seq, text in enumerate(texts, start_seq)]
    return spark.createDataFrame(rows, "run_id bigint, seq bigint, requested_at timestamp_ntz, payload string")
