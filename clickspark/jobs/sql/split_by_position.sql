SELECT source, id, split FROM {{position_splits}}
