SELECT customer_id,
       CASE WHEN regexp_full_match(lower(trim(email)), '[^@\s]+@[^@\s]*\.[^@\s]*') THEN lower(trim(email)) END AS email_clean,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8 THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits,
       trim(regexp_replace(nfc_normalize(address), ' {2,}', ' ', 'g')) AS address_clean
FROM cust
