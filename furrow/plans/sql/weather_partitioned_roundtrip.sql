SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather
