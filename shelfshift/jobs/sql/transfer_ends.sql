SELECT *, unnest([from_store_id, to_store_id]) AS store_id, unnest([true, false]) AS sends FROM draft_transfers
