SELECT actor2code, actor2name, actor2countrycode, avgtone FROM world_events
