SELECT
    eventid,
    actor1.name AS actor1_name,
    actor2.name AS actor2_name,
    actor2.countrycode AS actor2_countrycode,
    actiongeo.lat AS actiongeo_lat,
    actiongeo.long AS actiongeo_long
FROM nested_events
