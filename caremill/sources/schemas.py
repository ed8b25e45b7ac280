"""Declared schemas of the source tables."""

_CONDITIONS = (
    "array<struct<hcc_model_version string, hcc_code string, hcc_description string>>"
)

CLAIMS = f"""
    claim_id string, member_id string, form_type_code string, claim_number string,
    place_of_service_code string, service_year bigint,
    icd_details array<struct<
        icd_model_version string, icd_code string, is_deleted boolean, last_deleted_at timestamp,
        hcc_details {_CONDITIONS}
    >>,
    visit_type array<string>, procedure_codes array<string>,
    rendering_provider_tin array<string>, billing_provider_tin array<string>,
    rendering_provider_npi array<string>, billing_provider_npi array<string>,
    allowable boolean, allowed_disallowed_reason_code string,
    allowed_amount double, billed_amount double, paid_amount double, charged_amount double,
    adjudication_date date, service_start_date date, service_end_date date,
    claim_category string, type_of_bill_code string, batch_id string,
    loaded_at timestamp, last_updated_at timestamp,
    rendering_provider_name string, member_state string
"""

TABLES = {
    "claims": CLAIMS,
    "encounters": """
        encounter_id bigint, member_id string, encounter_dos date, encounter_npi string,
        provider_name string, encounter_state string, received_at timestamp
    """,
    "providers": """
        provider_npi string, tin string, provider_group_name string, provider_name string,
        tier string
    """,
    "member_providers": """
        member_id string, provider_npi string, provider_name string, effective_date string,
        end_date string
    """,
    "member_years": "member_id string, payment_year bigint, market string",
    "member_gaps": f"""
        member_id string, service_year bigint, hcc_details {_CONDITIONS},
        encounter array<struct<
            data_source string,
            dos_details struct<service_end_date date>,
            claim_details array<struct<
                claim_number string,
                provider_details array<struct<rendering_npi string, rendering_provider_name string>>
            >>
        >>
    """,
    "patients": """
        doc_path string, member_id string, first_name string, last_name string,
        date_of_birth string, blood_group string, icd_codes array<string>, patient_details string,
        billed_amount double, created_at timestamp, updated_at timestamp
    """,
    "patient_requests": """
        request_id bigint, received_at timestamp, op string, doc_path string, body string
    """,
    "care_gaps": """
        doc_path string, gap_type string, gap_status string, is_deleted boolean, yos string,
        hcc_code string, hcc_description string, hcc_model_version string
    """,
    "gap_diagnoses": "doc_path string, icd_code string, source_name string",
    "gap_feedback": """
        doc_path string, action_reason string, updated_at timestamp,
        selected_medical_codes array<string>, gap_type string, source_name string,
        user_first_name string, user_last_name string, user_npi string
    """,
    "inbox_files": "file_id bigint, file_name string, arrived_at timestamp, content string",
}
