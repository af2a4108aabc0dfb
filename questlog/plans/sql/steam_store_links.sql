-- Catalog links in the store category.
SELECT website_id, game, url FROM websites WHERE category = 13
