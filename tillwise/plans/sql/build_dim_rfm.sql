SELECT * FROM dim_rfm
