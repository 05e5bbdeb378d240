SELECT recipient_profile_id, teaching_hospital_id, recipient_npi, recipient_key, count(*) AS versions
FROM {{payment_versions}}
GROUP BY ALL
