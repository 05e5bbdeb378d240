-- The study columns ride through silver inside its last column, where they break only the last ties.
WITH general AS (
    SELECT * REPLACE ({'file': _ingest_source_file, 'study': NULL::VARCHAR[]} AS _ingest_source_file) FROM gnrl_payments
),
research AS (
    SELECT * REPLACE ({
        'file': _ingest_source_file,
        'study': list_transform(
            [
                study_id, name_of_study, context_of_research, principal_investigator_1_profile_id,
                principal_investigator_2_profile_id, principal_investigator_3_profile_id
            ],
            lambda text: coalesce(trim(text, ' '), '')
        )
    } AS _ingest_source_file)
    FROM rsrch_payments
)
SELECT
    payment_id,
    program_year,
    nullif(study[1], '') AS study_id,
    nullif(study[2], '') AS name_of_study,
    nullif(study[3], '') AS context_of_research,
    nullif(study[4], '') AS principal_investigator_1_profile_id,
    nullif(study[5], '') AS principal_investigator_2_profile_id,
    nullif(study[6], '') AS principal_investigator_3_profile_id
FROM (
    WITH gnrl_payments AS (FROM general), rsrch_payments AS (FROM research)
    SELECT *, _ingest_source_file.study AS study FROM {{silver_payments}}
)
WHERE payment_category = 'RESEARCH'
