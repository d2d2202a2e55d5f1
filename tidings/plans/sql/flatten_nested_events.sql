SELECT $flat_from_nested, NULL::VARCHAR AS sourceurl FROM nested_events
