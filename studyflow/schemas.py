"""Spark schemas of the nested API record, the flat record and the clean study."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def _arr(t) -> T.ArrayType:
    return T.ArrayType(t)


_OUTCOME = _struct(measure=S, timeFrame=S)

# Every leaf is a string so that a broken value survives to be logged; a
# list-valued ``phases`` reads as its JSON text and the eligibility module
# is kept as text so that its key count can be checked.
PROTOCOL_SECTION = _struct(
    identificationModule=_struct(nctId=S, briefTitle=S, officialTitle=S),
    statusModule=_struct(
        overallStatus=S,
        whyStopped=S,
        startDateStruct=_struct(date=S),
        primaryCompletionDateStruct=_struct(date=S),
        completionDateStruct=_struct(date=S),
    ),
    designModule=_struct(studyType=S, phases=S, enrollmentInfo=_struct(count=S, type=S)),
    conditionsModule=_struct(conditions=_arr(S)),
    sponsorCollaboratorsModule=_struct(
        leadSponsor=_struct(name=S, **{"class": S}),
        collaborators=_arr(_struct(name=S, **{"class": S})),
    ),
    armsInterventionsModule=_struct(interventions=_arr(_struct(type=S, name=S, description=S))),
    contactsLocationsModule=_struct(locations=_arr(_struct(facility=S, city=S, state=S, country=S))),
    outcomesModule=_struct(
        primaryOutcomes=_arr(_OUTCOME), secondaryOutcomes=_arr(_OUTCOME), otherOutcomes=_arr(_OUTCOME)
    ),
    eligibilityModule=S,
)

API_RECORD = _struct(protocolSection=PROTOCOL_SECTION, hasResults=T.VariantType())

ELIGIBILITY_MODULE = _struct(sex=S, minimumAge=S, maximumAge=S, healthyVolunteers=S)

# Logical fields of a flat record and the column names they are read from,
# in priority order.
FLAT_ALIASES: dict[str, tuple[str, ...]] = {
    "nct_id": ("nct_number", "nct_id", "nctid"),
    "brief_title": ("title", "brief_title", "study_title"),
    "official_title": ("official_title",),
    "study_type": ("study_type",),
    "overall_status": ("status", "overall_status", "recruitment"),
    "phase": ("phases", "phase"),
    "enrollment": ("enrollment",),
    "start_date": ("start_date",),
    "primary_completion_date": ("primary_completion_date",),
    "completion_date": ("completion_date",),
    "conditions": ("conditions", "condition"),
    "interventions": ("interventions", "intervention"),
    "locations": ("locations", "location"),
    "sponsors": ("sponsor_collaborators", "sponsor/collaborators", "sponsors"),
    "sex": ("gender", "sex"),
    "age": ("age",),
}

FLAT_RECORD = T.StructType(
    [T.StructField(name, S) for name in dict.fromkeys(a for v in FLAT_ALIASES.values() for a in v)]
)
