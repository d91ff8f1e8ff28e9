"""The merged listings of :mod:`tabwright.plans.loading`, stated in DuckDB SQL."""

MERGE_LISTING_UPDATES = """
SELECT * EXCLUDE (event_id, scraped_at, received_at), event_id,
       if(id IN (SELECT id FROM score_listings), 'updated', 'inserted') AS action
FROM listing_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, event_id DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM score_listings ANTI JOIN listing_feed USING (id)
"""
