-- SKU versions with report labels for missing descriptions and owners.
SELECT regexp_replace(trim(material), '^0+', '') AS material, changedon,
       COALESCE(prodh1_description, 'UNASSIGNED') AS prodh1_description,
       COALESCE(prodh2_description, 'UNASSIGNED') AS prodh2_description,
       COALESCE(prodh3_description, 'UNASSIGNED FAMILY') AS prodh3_description,
       COALESCE(prodh4_description, 'UNASSIGNED BRAND') AS prodh4_description,
       COALESCE(prodh5_description, 'UNASSIGNED') AS prodh5_description,
       COALESCE(prodh6_description, 'UNASSIGNED') AS prodh6_description,
       CASE WHEN COALESCE(upper(trim(zrptbown_txt)), '') = '' THEN 'UNASSIGNED' ELSE upper(trim(zrptbown_txt)) END AS brand_partner
FROM material_master
WHERE upper(trim(zrptbown_txt)) IS NULL OR upper(trim(zrptbown_txt)) <> 'DELETED'
