SELECT hour, province, failed_orders FROM province_hours
