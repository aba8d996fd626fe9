SELECT {int: uid}, {money: paymoney}, {int: siteid vip_id}, {label: dt dn} FROM {records: payment_log}
