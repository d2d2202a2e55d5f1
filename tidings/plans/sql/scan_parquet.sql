SELECT eventid, eventyear, eventday, actor1name, actor2name, actiongeo_fullname, nummentions
FROM world_events
WHERE eventyear BETWEEN 2010 AND 2012 AND quadclass = 4 AND nummentions >= 10
